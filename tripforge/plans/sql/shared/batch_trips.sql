-- The winning valid row of each trip in each batch, as delivered.
SELECT *
FROM sound_rows
QUALIFY row_number() OVER (
    PARTITION BY batch_date, trip_id
    ORDER BY tpep_dropoff_datetime DESC, vendor_id DESC, tpep_pickup_datetime DESC,
        passenger_count DESC, trip_distance DESC, pickup_longitude DESC, pickup_latitude DESC,
        dropoff_longitude DESC, dropoff_latitude DESC, pickup_zone DESC, dropoff_zone DESC,
        fare_amount DESC, extra DESC, mta_tax DESC, tip_amount DESC, tolls_amount DESC,
        payment_type DESC, trip_type DESC, ingestion_date DESC
) = 1
