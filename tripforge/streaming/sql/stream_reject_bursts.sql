WITH rejected AS (
    SELECT vendor_id, tpep_pickup_datetime AS picked_up, _corrupt_record,
        epoch_us(picked_up) - lag(epoch_us(picked_up)) OVER w > 600e6 AS follows_pause
    FROM tagged_rows
    WHERE len(validation_errors) > 0 AND vendor_id IS NOT NULL AND picked_up IS NOT NULL
    WINDOW w AS (PARTITION BY vendor_id ORDER BY tpep_pickup_datetime)
), numbered AS (
    SELECT *,
        count(*) FILTER (follows_pause) OVER (PARTITION BY vendor_id ORDER BY picked_up) AS burst
    FROM rejected
)
SELECT vendor_id, min(picked_up) AS burst_start, max(picked_up) AS burst_end,
    count(*) AS rejected_rows, count(_corrupt_record) AS corrupt_rows
FROM numbered
GROUP BY vendor_id, burst
HAVING count(*) >= 2
