WITH pieces AS (
    SELECT trip_id, vendor_id, hour_start,
        epoch_us(greatest(tpep_pickup_datetime, hour_start)) AS begins,
        epoch_us(least(tpep_dropoff_datetime, hour_start + INTERVAL 1 HOUR)) AS ends
    FROM current_trips, unnest(
        range(date_trunc('hour', tpep_pickup_datetime), tpep_dropoff_datetime, INTERVAL 1 HOUR)
    ) AS clock (hour_start)
    WHERE epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) <= 480 * 60e6
), levels AS (
    SELECT a.*, count(*) AS under_way
    FROM pieces a JOIN pieces b
        ON a.vendor_id IS NOT DISTINCT FROM b.vendor_id AND a.hour_start = b.hour_start
        AND b.begins <= a.begins AND a.begins < b.ends
    GROUP BY ALL
)
SELECT vendor_id, hour_start, count(*) AS active_trips, max(under_way) AS peak_trips,
    sum(ends - begins) / 60e6 AS busy_minutes
FROM levels
GROUP BY ALL
