-- The mean is rounded half up in whole numbers, from 10^-18 of a mile to hundredths.
SELECT batch_date, tpep_pickup_datetime::DATE AS route_date, pickup_zone,
    ((sum(parts) // count(parts) + 5000000000000000) // 10000000000000000)::DOUBLE / 100
        AS avg_distance,
    count(*) AS trip_count
FROM (
    SELECT *, replace(try_cast(trip_distance::TEXT AS DECIMAL(38, 18))::TEXT, '.', '')::HUGEINT AS parts
    FROM batch_trips
)
GROUP BY ALL
