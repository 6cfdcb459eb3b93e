SELECT batch_date, trip_id,
    CASE WHEN a.trip_id IS NULL THEN 'added' WHEN b.trip_id IS NULL THEN 'removed' ELSE 'changed'
    END AS change_type,
    list_filter([
        IF(a.vendor_id IS DISTINCT FROM b.vendor_id, 'vendor_id', NULL),
        IF(a.tpep_pickup_datetime IS DISTINCT FROM b.tpep_pickup_datetime,
            'tpep_pickup_datetime', NULL),
        IF(a.tpep_dropoff_datetime IS DISTINCT FROM b.tpep_dropoff_datetime,
            'tpep_dropoff_datetime', NULL),
        IF(a.passenger_count IS DISTINCT FROM b.passenger_count, 'passenger_count', NULL),
        IF(a.trip_distance IS DISTINCT FROM b.trip_distance, 'trip_distance', NULL),
        IF(a.pickup_longitude IS DISTINCT FROM b.pickup_longitude, 'pickup_longitude', NULL),
        IF(a.pickup_latitude IS DISTINCT FROM b.pickup_latitude, 'pickup_latitude', NULL),
        IF(a.dropoff_longitude IS DISTINCT FROM b.dropoff_longitude, 'dropoff_longitude', NULL),
        IF(a.dropoff_latitude IS DISTINCT FROM b.dropoff_latitude, 'dropoff_latitude', NULL),
        IF(a.pickup_zone IS DISTINCT FROM b.pickup_zone, 'pickup_zone', NULL),
        IF(a.dropoff_zone IS DISTINCT FROM b.dropoff_zone, 'dropoff_zone', NULL),
        IF(a.fare_amount IS DISTINCT FROM b.fare_amount, 'fare_amount', NULL),
        IF(a.extra IS DISTINCT FROM b.extra, 'extra', NULL),
        IF(a.mta_tax IS DISTINCT FROM b.mta_tax, 'mta_tax', NULL),
        IF(a.tip_amount IS DISTINCT FROM b.tip_amount, 'tip_amount', NULL),
        IF(a.tolls_amount IS DISTINCT FROM b.tolls_amount, 'tolls_amount', NULL),
        IF(a.payment_type IS DISTINCT FROM b.payment_type, 'payment_type', NULL),
        IF(a.trip_type IS DISTINCT FROM b.trip_type, 'trip_type', NULL),
        IF(a.ingestion_date IS DISTINCT FROM b.ingestion_date, 'ingestion_date', NULL)
    ], lambda name: name IS NOT NULL AND a.trip_id = b.trip_id) AS changed_columns,
    a.fare_amount AS old_fare, b.fare_amount AS new_fare
FROM (FROM batch_trips WHERE batch_date IN (SELECT batch_date FROM trips_resent)) a
FULL JOIN resent_trips b USING (batch_date, trip_id)
WHERE change_type <> 'changed' OR len(changed_columns) > 0
