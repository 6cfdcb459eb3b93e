-- Every data line with its typed fields. `misfits` lists the positions of the ill-typed ones.
WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: nullif(IF(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
    ) AS texts
    FROM bronze_lines
    WHERE line_no <> 1 AND regexp_matches(raw_line, '\S')
), checked AS (
    SELECT *, list_transform(texts, lambda field, i: IF(CASE
        WHEN i IN (1, 2, 11, 12, 18, 19) THEN true
        WHEN i IN (3, 4) THEN try_cast(field AS TIMESTAMP) IS NOT NULL
            AND regexp_full_match(field, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
        WHEN i = 5 THEN try_cast(field AS INTEGER) IS NOT NULL
            AND regexp_full_match(field, '[+-]?\d+')
        WHEN i = 20 THEN try_cast(field AS DATE) IS NOT NULL
            AND regexp_full_match(field, '\d{4}-\d\d-\d\d')
        ELSE regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    END, field, NULL)) AS f
    FROM split
)
SELECT batch_date, f[1] AS trip_id, f[2] AS vendor_id,
    f[3]::TIMESTAMPTZ AS tpep_pickup_datetime, f[4]::TIMESTAMPTZ AS tpep_dropoff_datetime,
    f[5]::INTEGER AS passenger_count, f[6]::DOUBLE AS trip_distance,
    f[7]::DOUBLE AS pickup_longitude, f[8]::DOUBLE AS pickup_latitude,
    f[9]::DOUBLE AS dropoff_longitude, f[10]::DOUBLE AS dropoff_latitude,
    f[11] AS pickup_zone, f[12] AS dropoff_zone,
    f[13]::DOUBLE AS fare_amount, f[14]::DOUBLE AS extra, f[15]::DOUBLE AS mta_tax,
    f[16]::DOUBLE AS tip_amount, f[17]::DOUBLE AS tolls_amount,
    f[18] AS payment_type, f[19] AS trip_type, f[20]::DATE AS ingestion_date,
    list_filter(range(1, 21), lambda i: texts[i] IS NOT NULL AND f[i] IS NULL) AS misfits,
    IF(len(texts) <> 20 OR len(misfits) > 0, raw_line, NULL) AS _corrupt_record,
    file_name, line_no, raw_line, len(texts)::INTEGER AS field_count
FROM checked
