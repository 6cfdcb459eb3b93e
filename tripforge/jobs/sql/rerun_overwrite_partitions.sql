SELECT batch_date, tpep_pickup_datetime::DATE AS route_date, vendor_id, count(*) AS trip_count,
    round(sum(try_cast(fare_amount::TEXT AS DECIMAL(38, 20))), 2)::DOUBLE AS total_fare
FROM (SELECT *, 1 AS delivery FROM batch_trips UNION ALL SELECT *, 2 FROM resent_trips)
GROUP BY batch_date, route_date, vendor_id, delivery
QUALIFY delivery = max(delivery) OVER (PARTITION BY batch_date, route_date, vendor_id)
