SELECT trip_id, count(*) AS row_count, count(DISTINCT batch_date) AS batch_count,
    count(DISTINCT (
        vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
        pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, pickup_zone,
        dropoff_zone, fare_amount, extra, mta_tax, tip_amount, tolls_amount, payment_type, trip_type
    )) AS version_count,
    IF(version_count = 1, 'copies', 'conflict') AS kind,
    list_filter([
        IF(count(DISTINCT [vendor_id]) > 1, 'vendor_id', NULL),
        IF(count(DISTINCT [tpep_pickup_datetime]) > 1, 'tpep_pickup_datetime', NULL),
        IF(count(DISTINCT [tpep_dropoff_datetime]) > 1, 'tpep_dropoff_datetime', NULL),
        IF(count(DISTINCT [passenger_count]) > 1, 'passenger_count', NULL),
        IF(count(DISTINCT [trip_distance]) > 1, 'trip_distance', NULL),
        IF(count(DISTINCT [pickup_longitude]) > 1, 'pickup_longitude', NULL),
        IF(count(DISTINCT [pickup_latitude]) > 1, 'pickup_latitude', NULL),
        IF(count(DISTINCT [dropoff_longitude]) > 1, 'dropoff_longitude', NULL),
        IF(count(DISTINCT [dropoff_latitude]) > 1, 'dropoff_latitude', NULL),
        IF(count(DISTINCT [pickup_zone]) > 1, 'pickup_zone', NULL),
        IF(count(DISTINCT [dropoff_zone]) > 1, 'dropoff_zone', NULL),
        IF(count(DISTINCT [fare_amount]) > 1, 'fare_amount', NULL),
        IF(count(DISTINCT [extra]) > 1, 'extra', NULL),
        IF(count(DISTINCT [mta_tax]) > 1, 'mta_tax', NULL),
        IF(count(DISTINCT [tip_amount]) > 1, 'tip_amount', NULL),
        IF(count(DISTINCT [tolls_amount]) > 1, 'tolls_amount', NULL),
        IF(count(DISTINCT [payment_type]) > 1, 'payment_type', NULL),
        IF(count(DISTINCT [trip_type]) > 1, 'trip_type', NULL)
    ], lambda name: name IS NOT NULL) AS differing_columns
FROM trips_raw
WHERE trip_id IS NOT NULL AND _corrupt_record IS NULL
GROUP BY trip_id
HAVING count(*) > 1
