WITH batches AS (
    SELECT batch_date, day(batch_date) % 6 AS ingestion_faults, day(batch_date) % 4 AS gold_faults,
        (SELECT count(*) FROM tagged_lines l WHERE l.batch_date = b.batch_date) AS lines,
        (SELECT count(*) FROM line_silver s WHERE s.batch_date = b.batch_date) AS trips,
        CASE WHEN ingestion_faults > 3 THEN 'ingestion' WHEN gold_faults > 2 THEN 'gold' END AS step
    FROM (SELECT DISTINCT batch_date FROM bronze_lines) b
)
SELECT batch_date, if(step IS NULL, 'succeeded', 'failed') AS status, step AS failed_step,
    least(ingestion_faults + 1, 4)::INT AS ingestion_tries,
    if(step = 'ingestion', 0, least(gold_faults + 1, 3))::INT AS gold_tries,
    if(step = 'ingestion', NULL, lines) AS records_read,
    if(step = 'ingestion', NULL, trips) AS silver_rows,
    if(step IS NULL, 4 * trips, NULL) AS gold_trips
FROM batches
