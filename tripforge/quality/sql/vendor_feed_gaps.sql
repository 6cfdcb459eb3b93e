WITH neighbours AS (
    SELECT vendor_id,
        lag(tpep_pickup_datetime) OVER (PARTITION BY vendor_id ORDER BY tpep_pickup_datetime)
            AS gap_start,
        tpep_pickup_datetime AS gap_end
    FROM sound_rows
    WHERE vendor_id IS NOT NULL AND tpep_pickup_datetime::DATE
        BETWEEN (SELECT min(batch_date) FROM trips_raw) AND (SELECT max(batch_date) FROM trips_raw)
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 60e6 AS gap_minutes
FROM neighbours
WHERE gap_minutes >= 120
