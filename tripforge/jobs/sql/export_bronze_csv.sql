SELECT * EXCLUDE (_corrupt_record) REPLACE (
    nullif(trip_id, '') AS trip_id, nullif(vendor_id, '') AS vendor_id,
    nullif(pickup_zone, '') AS pickup_zone, nullif(dropoff_zone, '') AS dropoff_zone,
    nullif(payment_type, '') AS payment_type, nullif(trip_type, '') AS trip_type
)
FROM trips_raw
WHERE _corrupt_record IS NULL
