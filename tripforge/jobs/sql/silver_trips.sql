SELECT * REPLACE (upper(payment_type) AS payment_type, upper(trip_type) AS trip_type),
    (floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))) / 60
        AS trip_duration_minutes,
    tpep_pickup_datetime::DATE AS route_date,
    hour(tpep_pickup_datetime)::INTEGER AS pickup_hour,
    trip_distance / nullif(trip_duration_minutes / 60, 0) AS trip_speed_estimate,
    fare_amount / trip_distance AS fare_per_mile
FROM batch_trips
