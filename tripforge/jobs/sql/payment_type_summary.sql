SELECT batch_date, tpep_pickup_datetime::DATE AS route_date, upper(payment_type) AS payment_type,
    round(sum(try_cast(fare_amount::TEXT AS DECIMAL(38, 20))), 2)::DOUBLE AS total_fare,
    count(*) AS trip_count
FROM batch_trips
GROUP BY ALL
