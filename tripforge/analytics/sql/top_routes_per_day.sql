WITH routes AS (
    SELECT route_date, pickup_zone, dropoff_zone,
        round(sum(try_cast(fare_amount::TEXT AS DECIMAL(38, 20))), 2)::DOUBLE AS total_fare,
        count(*) AS trip_count
    FROM current_trips
    WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL
    GROUP BY ALL
)
SELECT route_date, (row_number() OVER w)::INTEGER AS route_rank, * EXCLUDE (route_date)
FROM routes
WINDOW w AS (
    PARTITION BY route_date ORDER BY total_fare DESC, trip_count DESC, pickup_zone, dropoff_zone
)
QUALIFY route_rank <= 10
