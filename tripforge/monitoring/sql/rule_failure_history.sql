WITH kept AS (
    SELECT ingestion_date, valid_rows + invalid_rows AS checked,
        json_extract(doc, '$.stats.validation') AS counters
    FROM readable_reports
    WHERE ingestion_date IS NOT NULL AND checked IS NOT NULL
    QUALIFY file_name = max(file_name) OVER (PARTITION BY site_id, ingestion_date)
), failures AS (
    SELECT *, unnest(map_entries(counters::MAP(VARCHAR, BIGINT)), recursive := true)
    FROM kept
)
SELECT ingestion_date, key AS rule_name, sum(value)::BIGINT AS failed_rows,
    sum(checked)::BIGINT AS checked_rows, failed_rows / nullif(checked_rows, 0) AS failure_share,
    count(*) FILTER (value > 0) AS sites_affected
FROM failures
WHERE key NOT IN ('valid_rows', 'invalid_rows') AND value IS NOT NULL
GROUP BY ingestion_date, key
