WITH dated AS (
    SELECT *, try_cast(ingestion_date AS DATE) AS reported
    FROM readable_reports
    WHERE regexp_full_match(ingestion_date, '\d{4}-\d\d-\d\d') AND reported IS NOT NULL
), calendar AS (
    SELECT site_id,
        unnest(generate_series(min(reported), max(reported), INTERVAL 1 DAY))::DATE AS batch_date
    FROM dated
    GROUP BY site_id
), tallied AS (
    SELECT calendar.site_id, batch_date, count(file_name) AS runs,
        count(*) FILTER (outcome = 'failed') AS failed_runs,
        arg_max({outcome: outcome, step: step_names[-1]}, file_name)
            FILTER (outcome <> 'validate_only') AS newest
    FROM calendar LEFT JOIN dated ON calendar.site_id = dated.site_id AND reported = batch_date
    GROUP BY calendar.site_id, batch_date
)
SELECT * EXCLUDE (newest),
    IF(runs = 0, 'missing', coalesce(newest.outcome, 'validate_only')) AS state,
    IF(state = 'failed', newest.step, NULL) AS failed_step
FROM tallied
