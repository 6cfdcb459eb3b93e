WITH files AS (
    SELECT batch_date, file_name, max(raw_line) FILTER (line_no = 1) AS first_line,
        count(*) FILTER (line_no <> 1 AND NOT regexp_matches(raw_line, '\S')) AS blank_lines
    FROM bronze_lines
    GROUP BY ALL
), headers AS (
    SELECT *, [
        'trip_id', 'vendor_id', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count',
        'trip_distance', 'pickup_longitude', 'pickup_latitude', 'dropoff_longitude',
        'dropoff_latitude', 'pickup_zone', 'dropoff_zone', 'fare_amount', 'extra', 'mta_tax',
        'tip_amount', 'tolls_amount', 'payment_type', 'trip_type', 'ingestion_date'
    ] AS expected,
    CASE
        WHEN split(first_line, ',') = expected THEN 'ok'
        WHEN split(lower(first_line), ',') = expected THEN 'case_only'
        WHEN list_sort(split(lower(first_line), ',')) = list_sort(expected) THEN 'reordered'
        ELSE 'different'
    END AS header_status
    FROM files
)
SELECT batch_date, file_name, header_status, blank_lines, count(raw_line) AS records_read,
    count(_corrupt_record) AS corrupt_records,
    count(*) FILTER (raw_line = first_line) AS repeated_headers
FROM headers LEFT JOIN parsed_lines USING (batch_date, file_name)
GROUP BY ALL
