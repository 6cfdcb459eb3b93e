SELECT batch_date, file_name,
    count(*) FILTER (len(validation_errors) = 0) AS accepted_rows,
    count(*) FILTER (len(validation_errors) > 0) AS quarantined_rows,
    count(_corrupt_record) AS corrupt_rows,
    round(sum(try_cast(fare::TEXT AS DECIMAL(38, 20))), 2)::DOUBLE AS accepted_fare
FROM (SELECT *, IF(len(validation_errors) = 0, fare_amount, 0) AS fare FROM tagged_lines)
GROUP BY ALL
