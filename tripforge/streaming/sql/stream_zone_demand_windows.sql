WITH on_time AS (
    SELECT DISTINCT trip_id, tpep_pickup_datetime AS picked_up, pickup_zone
    FROM sound_rows
    WHERE batch_date - tpep_pickup_datetime::DATE BETWEEN 0 AND 3
), windowed AS (
    SELECT pickup_zone,
        to_timestamp((floor(epoch(picked_up) / 900) - unnest(range(4))) * 900) AS window_start
    FROM on_time
)
SELECT window_start, pickup_zone, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS pickups
FROM windowed
GROUP BY ALL
