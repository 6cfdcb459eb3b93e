WITH delivered AS (
    SELECT batch_date, count(*) AS records_read,
        count(*) FILTER (len(validation_errors) > 0) AS invalid_rows
    FROM tagged_rows
    GROUP BY batch_date
)
SELECT delivered.*, invalid_rows / records_read AS invalid_share,
    IF(10 * invalid_rows > records_read, 'held', 'published') AS decision,
    IF(decision = 'held', 0, trips) AS silver_rows
FROM delivered
LEFT JOIN (SELECT batch_date, count(*) AS trips FROM batch_trips GROUP BY ALL) USING (batch_date)
