-- The report files whose body is one JSON object, with their members.
SELECT site_id, file_name, doc,
    doc ->> 'ingestion_date' AS ingestion_date,
    [step ->> 'name' FOR step IN json_extract(doc, '$.steps[*]')] AS step_names,
    (doc ->> '$.stats.ingestion.records_read')::BIGINT AS records_read,
    (doc ->> '$.stats.ingestion.corrupt_records')::BIGINT AS corrupt_records,
    (doc ->> '$.stats.validation.valid_rows')::BIGINT AS valid_rows,
    (doc ->> '$.stats.validation.invalid_rows')::BIGINT AS invalid_rows,
    (doc ->> '$.stats.silver.rows')::BIGINT AS silver_rows,
    list_sum((doc ->> '$.stats.gold.*.rows')::BIGINT[])::BIGINT AS gold_rows,
    CASE
        WHEN (doc ->> '$.stats.gold') IS NOT NULL THEN 'complete'
        WHEN (doc ->> '$.stats.validation') IS NOT NULL AND (doc ->> '$.stats.ingestion') IS NULL
            THEN 'validate_only'
        ELSE 'failed'
    END AS outcome
FROM (SELECT *, try_cast(body AS JSON) AS doc FROM run_reports)
WHERE file_name GLOB 'run_metrics_*.json' AND json_type(doc) = 'OBJECT'
