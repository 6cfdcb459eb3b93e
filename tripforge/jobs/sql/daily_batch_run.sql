WITH lines AS (
    SELECT batch_date, count(raw_line) AS records_read, count(_corrupt_record) AS corrupt_records,
        count(*) FILTER (len(validation_errors) = 0) AS valid_rows,
        count(*) FILTER (len(validation_errors) > 0) AS invalid_rows
    FROM (SELECT DISTINCT batch_date FROM bronze_lines) LEFT JOIN tagged_lines USING (batch_date)
    GROUP BY batch_date
), published AS (
    SELECT batch_date, count(*) AS trips,
        round(sum(try_cast(fare_amount::TEXT AS DECIMAL(38, 20))), 2)::DOUBLE AS fare,
        count(DISTINCT (day, vendor_id)) + count(DISTINCT (day, pickup_zone))
            + count(DISTINCT (day, hour(tpep_pickup_datetime)))
            + count(DISTINCT (day, upper(payment_type))) AS summaries
    FROM (SELECT *, tpep_pickup_datetime::DATE AS day FROM line_silver)
    GROUP BY batch_date
)
SELECT lines.*, coalesce(trips, 0) AS silver_rows, coalesce(summaries, 0) AS gold_rows,
    coalesce(fare, 0) AS total_fare
FROM lines LEFT JOIN published USING (batch_date)
