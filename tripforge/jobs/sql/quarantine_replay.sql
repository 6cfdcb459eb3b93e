-- After the replay, silver is that of a fresh run under the looser limits.
WITH rechecked AS (
    SELECT *, coalesce(
        trip_id IS NOT NULL AND _corrupt_record IS NULL AND fare_amount >= 0 AND trip_distance >= 0
        AND tpep_pickup_datetime < tpep_dropoff_datetime
        AND coalesce(passenger_count BETWEEN 0 AND 8, true), false) AS passes
    FROM tagged_rows
), ranked AS (
    SELECT *, len(validation_errors) = 0 AS passed_before, passes AND row_number() OVER (
        PARTITION BY batch_date, trip_id, passes
        ORDER BY tpep_dropoff_datetime DESC, vendor_id DESC, tpep_pickup_datetime DESC,
            passenger_count DESC, trip_distance DESC, pickup_longitude DESC, pickup_latitude DESC,
            dropoff_longitude DESC, dropoff_latitude DESC, pickup_zone DESC, dropoff_zone DESC,
            fare_amount DESC
    ) = 1 AS wins
    FROM rechecked
)
SELECT batch_date,
    count(*) FILTER (passes AND NOT passed_before) AS released_rows,
    count(*) FILTER (NOT passes) AS still_quarantined,
    count(DISTINCT trip_id) FILTER (passed_before) AS silver_before,
    count(*) FILTER (wins) AS silver_after,
    round(sum(try_cast(IF(wins, fare_amount, 0)::TEXT AS DECIMAL(38, 20))), 2)::DOUBLE AS total_fare
FROM ranked
GROUP BY batch_date
