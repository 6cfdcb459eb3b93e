WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.trip_id AS this, b.trip_id AS other
    FROM current_trips a
    JOIN current_trips b USING (vendor_id, pickup_zone, dropoff_zone, trip_distance)
    WHERE a.trip_id <> b.trip_id
        AND abs(epoch_us(a.tpep_pickup_datetime) - epoch_us(b.tpep_pickup_datetime)) <= 120e6
        AND abs(epoch_us(a.tpep_dropoff_datetime) - epoch_us(b.tpep_dropoff_datetime)) <= 120e6
), connected AS (
    SELECT this, other FROM links
    UNION
    SELECT connected.this, links.other FROM connected JOIN links ON connected.other = links.this
)
SELECT this AS trip_id, first(other ORDER BY b.tpep_pickup_datetime, other) AS kept_trip_id,
    count(*) AS group_size, this = kept_trip_id AS is_kept, a.fare_amount
FROM connected
JOIN current_trips a ON this = a.trip_id
JOIN current_trips b ON other = b.trip_id
GROUP BY this, a.fare_amount
