SELECT site_id, file_name, ingestion_date,
    (doc ->> 'start_time')::DOUBLE AS start_time, (doc ->> 'end_time')::DOUBLE AS end_time,
    step_names, records_read, corrupt_records, valid_rows, invalid_rows,
    doc ->> '$.stats.quarantine_path' AS quarantine_path,
    doc ->> '$.stats.silver.path' AS silver_path,
    silver_rows, gold_rows, outcome
FROM readable_reports
