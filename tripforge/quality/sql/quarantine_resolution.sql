WITH cases AS (
    SELECT trip_id, count(*) FILTER (len(validation_errors) > 0) AS rejected_rows,
        min(batch_date) FILTER (len(validation_errors) > 0) AS first_rejected,
        min(batch_date) FILTER (len(validation_errors) = 0) AS first_accepted
    FROM tagged_rows
    WHERE trip_id IS NOT NULL
    GROUP BY trip_id
)
SELECT *,
    CASE
        WHEN first_accepted IS NULL THEN 'open'
        WHEN first_accepted < first_rejected THEN 'accepted_before'
        WHEN first_accepted = first_rejected THEN 'same_batch'
        ELSE 'repaired'
    END AS status,
    CASE status
        WHEN 'repaired' THEN first_accepted - first_rejected
        WHEN 'open' THEN (SELECT max(batch_date) FROM trips_raw) - first_rejected
        ELSE 0
    END::INTEGER AS days_open
FROM cases
WHERE rejected_rows > 0
