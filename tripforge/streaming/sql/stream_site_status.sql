WITH marked AS (
    SELECT *, max(file_name) FILTER (outcome = 'complete') OVER (PARTITION BY site_id) AS mark
    FROM readable_reports
)
SELECT site_id, count(*) AS runs, count(*) FILTER (outcome = 'failed') AS failed_runs,
    max(file_name) AS latest_file, arg_max(outcome, file_name) AS latest_outcome,
    mark AS last_complete_file,
    count(*) FILTER (outcome = 'failed' AND coalesce(file_name > mark, true))
        AS failures_since_complete
FROM marked
GROUP BY site_id, mark
