SELECT batch_date, file_name, line_no, raw_line, field_count,
    CASE sign(field_count - 20)
        WHEN -1 THEN 'too_few_fields' WHEN 1 THEN 'too_many_fields' ELSE 'bad_value'
    END AS reason,
    IF(field_count = 20, [
        'trip_id', 'vendor_id', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count',
        'trip_distance', 'pickup_longitude', 'pickup_latitude', 'dropoff_longitude',
        'dropoff_latitude', 'pickup_zone', 'dropoff_zone', 'fare_amount', 'extra', 'mta_tax',
        'tip_amount', 'tolls_amount', 'payment_type', 'trip_type', 'ingestion_date'
    ][misfits[1]], NULL) AS first_bad_column
FROM parsed_lines
WHERE _corrupt_record IS NOT NULL
