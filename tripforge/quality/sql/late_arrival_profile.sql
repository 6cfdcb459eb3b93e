WITH first_arrivals AS (
    SELECT vendor_id, (batch_date - tpep_pickup_datetime::DATE)::INTEGER AS lag_days
    FROM batch_trips
    QUALIFY batch_date = min(batch_date) OVER (PARTITION BY trip_id)
)
SELECT vendor_id, lag_days, count(*) AS trip_count,
    count(*) / sum(count(*)) OVER (PARTITION BY vendor_id) AS share,
    sum(count(*)) OVER (PARTITION BY vendor_id ORDER BY lag_days)
        / sum(count(*)) OVER (PARTITION BY vendor_id) AS cumulative_share
FROM first_arrivals
GROUP BY vendor_id, lag_days
