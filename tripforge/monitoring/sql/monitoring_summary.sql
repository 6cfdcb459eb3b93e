WITH newest AS (
    SELECT site_id, file_name
    FROM run_reports
    WHERE file_name GLOB 'run_metrics_*.json'
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY file_name DESC) <= 5
)
SELECT site_id, file_name, ingestion_date,
    coalesce(json_array_length(doc, '$.steps'), 0)::INTEGER AS step_count,
    records_read, corrupt_records, valid_rows, invalid_rows, silver_rows, gold_rows,
    count(*) OVER (PARTITION BY site_id) AS report_count
FROM readable_reports JOIN newest USING (site_id, file_name)
