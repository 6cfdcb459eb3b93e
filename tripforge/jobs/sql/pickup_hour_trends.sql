SELECT batch_date, tpep_pickup_datetime::DATE AS route_date,
    hour(tpep_pickup_datetime)::INTEGER AS pickup_hour, count(*) AS trip_count
FROM batch_trips
GROUP BY ALL
