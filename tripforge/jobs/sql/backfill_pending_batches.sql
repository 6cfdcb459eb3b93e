SELECT batch_date, (1 + day(batch_date) % 2)::INTEGER AS published_in_run,
    count(trip_id) AS silver_rows,
    coalesce(round(sum(try_cast(fare_amount::TEXT AS DECIMAL(38, 20))), 2)::DOUBLE, 0) AS total_fare
FROM (SELECT DISTINCT batch_date FROM bronze_lines) LEFT JOIN line_silver USING (batch_date)
GROUP BY batch_date
