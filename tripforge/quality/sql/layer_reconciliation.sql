WITH fates AS (
    SELECT batch_date, fare_amount, 'quarantined' AS fate
    FROM tagged_rows WHERE len(validation_errors) > 0
    UNION ALL
    SELECT batch_date, fare_amount, 'superseded' FROM (FROM sound_rows EXCEPT ALL FROM batch_trips)
    UNION ALL
    SELECT batch_date, fare_amount, 'silver' FROM batch_trips
)
SELECT batch_date, count(*) AS raw_rows,
    count(*) FILTER (fate = 'quarantined') AS quarantined_rows,
    count(*) FILTER (fate = 'superseded') AS superseded_rows,
    count(*) FILTER (fate = 'silver') AS silver_rows,
    round(sum(fare), 2)::DOUBLE AS raw_fare,
    round(sum(IF(fate = 'quarantined', fare, 0)), 2)::DOUBLE AS quarantined_fare,
    round(sum(IF(fate = 'superseded', fare, 0)), 2)::DOUBLE AS superseded_fare,
    round(sum(IF(fate = 'silver', fare, 0)), 2)::DOUBLE AS silver_fare
FROM (SELECT *, coalesce(try_cast(fare_amount::TEXT AS DECIMAL(38, 20)), 0) AS fare FROM fates)
GROUP BY batch_date
