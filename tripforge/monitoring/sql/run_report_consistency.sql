SELECT site_id, file_name, 'rows_conserved' AS check_name, ingestion_date,
    records_read AS left_value, valid_rows + invalid_rows AS right_value
FROM readable_reports
WHERE left_value <> right_value
UNION ALL
SELECT site_id, file_name, 'corrupt_agrees', ingestion_date,
    corrupt_records, (doc ->> '$.stats.validation.schema_corruption')::BIGINT AS tagged
FROM readable_reports
WHERE corrupt_records <> tagged
UNION ALL
SELECT site_id, file_name, 'silver_within_valid', ingestion_date, silver_rows, valid_rows
FROM readable_reports
WHERE silver_rows > valid_rows
