WITH trips_before AS (
    SELECT *, tpep_pickup_datetime::DATE AS route_date
    FROM batch_trips
    WHERE batch_date < (SELECT max(batch_date) FROM trips_raw)
    QUALIFY row_number() OVER (
        PARTITION BY trip_id ORDER BY tpep_dropoff_datetime DESC, batch_date DESC
    ) = 1
), totals AS (
    SELECT is_final, route_date, vendor_id,
        round(sum(try_cast(fare_amount::TEXT AS DECIMAL(38, 20))), 2)::DOUBLE AS total_fare,
        round(sum(try_cast(tip_amount::TEXT AS DECIMAL(38, 20))), 2)::DOUBLE AS total_tip,
        count(*) AS trip_count
    FROM (
        SELECT *, true AS is_final FROM current_trips
        UNION ALL BY NAME
        SELECT *, false AS is_final FROM trips_before
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (is_final), count(*) OVER alike = 1 AS changed
FROM totals
WINDOW alike AS (PARTITION BY route_date, vendor_id, total_fare, total_tip, trip_count)
QUALIFY is_final
