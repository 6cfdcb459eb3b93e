WITH speeds AS (
    SELECT pickup_zone, hour(tpep_pickup_datetime)::INTEGER AS pickup_hour,
        trip_distance * 3600 / secs AS mph, median(mph) OVER (PARTITION BY pickup_zone) AS usual
    FROM current_trips
    WHERE secs > 0
)
SELECT pickup_zone, pickup_hour, count(*) AS trip_count, quantile_cont(mph, 0.1) AS p10_speed,
    median(mph) AS median_speed, quantile_cont(mph, 0.9) AS p90_speed,
    median(mph) / any_value(usual) AS relative_speed
FROM speeds
GROUP BY ALL
