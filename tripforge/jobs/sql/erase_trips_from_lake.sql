WITH requested AS (
    SELECT DISTINCT trip_id, true AS is_erased
    FROM trips_resent
    WHERE batch_date = (SELECT max(batch_date) FROM trips_resent)
        AND trip_id != '00000000-0000-0000-0000-000000000000'
), rejected AS (
    SELECT batch_date, count(is_erased) FILTER (len(validation_errors) > 0) AS erased,
        count(*) FILTER (len(validation_errors) > 0 AND is_erased IS NULL) AS kept
    FROM tagged_rows LEFT JOIN requested USING (trip_id)
    GROUP BY batch_date
), trips AS (
    SELECT *, tpep_pickup_datetime::DATE AS day FROM batch_trips LEFT JOIN requested USING (trip_id)
), lost AS (
    SELECT batch_date, count(is_erased) AS erased FROM trips GROUP BY batch_date
), published AS (
    SELECT batch_date, count(*) AS kept,
        count(DISTINCT (day, vendor_id)) + count(DISTINCT (day, pickup_zone))
            + count(DISTINCT (day, hour(tpep_pickup_datetime)))
            + count(DISTINCT (day, upper(payment_type))) AS summaries
    FROM trips WHERE is_erased IS NULL GROUP BY batch_date
), revenue AS (
    SELECT batch_date, sum(fare)::DOUBLE AS fare
    FROM (
        SELECT batch_date, round(sum(try_cast(fare_amount::TEXT AS DECIMAL(38, 20))), 2) AS fare
        FROM trips WHERE is_erased IS NULL GROUP BY batch_date, day, vendor_id
    )
    GROUP BY batch_date
)
SELECT batch_date, rejected.erased AS quarantine_erased, coalesce(lost.erased, 0) AS silver_erased,
    rejected.kept AS quarantine_rows, coalesce(published.kept, 0) AS silver_rows,
    coalesce(summaries, 0) AS gold_rows, coalesce(fare, 0) AS total_fare
FROM rejected
LEFT JOIN lost USING (batch_date)
LEFT JOIN published USING (batch_date)
LEFT JOIN revenue USING (batch_date)
