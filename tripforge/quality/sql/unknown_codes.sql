WITH found AS (
    SELECT column_name, found_value, count(*) AS row_count,
        min(batch_date) AS first_batch, max(batch_date) AS last_batch
    FROM (
        UNPIVOT (FROM trips_raw WHERE _corrupt_record IS NULL)
        ON vendor_id, pickup_zone, dropoff_zone, payment_type, trip_type
        INTO NAME column_name VALUE found_value
    )
    GROUP BY ALL
)
SELECT *, (
    SELECT min(code) FROM known_codes k
    WHERE k.column_name = found.column_name
        AND lower(trim(code, ' ')) = lower(trim(found_value, ' '))
) AS suggested_code
FROM found
WHERE NOT EXISTS (
    FROM known_codes k
    WHERE k.column_name = found.column_name
        AND IF(k.column_name LIKE '%_type', upper(code) = upper(found_value), code = found_value)
)
