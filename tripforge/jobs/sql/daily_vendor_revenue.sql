SELECT batch_date, tpep_pickup_datetime::DATE AS route_date, vendor_id,
    round(sum(try_cast(fare_amount::TEXT AS DECIMAL(38, 20))), 2)::DOUBLE AS total_fare,
    round(sum(try_cast(tip_amount::TEXT AS DECIMAL(38, 20))), 2)::DOUBLE AS total_tip,
    count(*) AS trip_count
FROM batch_trips
GROUP BY ALL
