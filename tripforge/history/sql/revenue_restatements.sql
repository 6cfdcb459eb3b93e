WITH batches AS (
    SELECT DISTINCT batch_date AS as_of FROM trips_raw
), known AS (
    SELECT as_of, tpep_pickup_datetime::DATE AS route_date, trip_id, fare_amount
    FROM batches JOIN batch_trips ON batch_date <= as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, trip_id ORDER BY tpep_dropoff_datetime DESC, batch_date DESC
    ) = 1
), totals AS (
    SELECT route_date, as_of, count(trip_id) AS trips,
        coalesce(round(sum(try_cast(fare_amount::TEXT AS DECIMAL(38, 20))), 2), 0) AS fare
    FROM (FROM batches, (SELECT DISTINCT route_date FROM known))
    LEFT JOIN known USING (as_of, route_date)
    GROUP BY ALL
)
SELECT route_date, as_of AS batch_date, trips AS trip_count, fare::DOUBLE AS total_fare,
    trips - lag(trips, 1, 0) OVER w AS count_change,
    (fare - lag(fare, 1, 0) OVER w)::DOUBLE AS fare_change
FROM totals
WINDOW w AS (PARTITION BY route_date ORDER BY as_of)
QUALIFY count_change <> 0 OR fare_change <> 0
