-- The winning valid row of each trip over all batches, with its date and whole seconds.
SELECT *,
    tpep_pickup_datetime::DATE AS route_date,
    (floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime)))::BIGINT AS secs
FROM sound_rows
QUALIFY row_number() OVER (
    PARTITION BY trip_id
    ORDER BY tpep_dropoff_datetime DESC, batch_date DESC, vendor_id DESC, tpep_pickup_datetime DESC,
        passenger_count DESC, trip_distance DESC, pickup_longitude DESC, pickup_latitude DESC,
        dropoff_longitude DESC, dropoff_latitude DESC, pickup_zone DESC, dropoff_zone DESC,
        fare_amount DESC, extra DESC, mta_tax DESC, tip_amount DESC, tolls_amount DESC,
        payment_type DESC, trip_type DESC, ingestion_date DESC
) = 1
