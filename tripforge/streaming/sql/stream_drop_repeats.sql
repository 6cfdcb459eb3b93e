SELECT DISTINCT * EXCLUDE (batch_date, ingestion_date)
FROM sound_rows
