WITH routes AS (
    SELECT pickup_zone, dropoff_zone, count(*) AS trip_count, avg(trip_distance) AS avg_distance,
        avg(secs) / 60 AS avg_minutes,
        round(sum(try_cast(fare_amount::TEXT AS DECIMAL(38, 20))), 2)::DOUBLE AS total_fare
    FROM current_trips
    WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL
    GROUP BY ALL
)
SELECT a.*, a.trip_count / sum(a.trip_count) OVER (PARTITION BY a.pickup_zone) AS origin_share,
    coalesce(b.trip_count, 0) AS reverse_trips
FROM routes a
LEFT JOIN routes b ON a.pickup_zone = b.dropoff_zone AND a.dropoff_zone = b.pickup_zone
