WITH contents AS (
    SELECT *, (
        vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
        pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, pickup_zone,
        dropoff_zone, fare_amount, extra, mta_tax, tip_amount, tolls_amount, payment_type, trip_type
    ) AS said
    FROM batch_trips
), openings AS (
    SELECT * FROM contents
    QUALIFY said IS DISTINCT FROM lag(said) OVER (PARTITION BY trip_id ORDER BY batch_date)
)
SELECT trip_id, (row_number() OVER w)::INTEGER AS version_no, batch_date AS valid_from,
    lead(batch_date) OVER w AS valid_to, valid_to IS NULL AS is_current,
    vendor_id, tpep_dropoff_datetime, fare_amount, tip_amount
FROM openings
WINDOW w AS (PARTITION BY trip_id ORDER BY batch_date)
