SELECT batch_date, count(*) AS records_read, count(_corrupt_record) AS corrupt_records
FROM parsed_lines
GROUP BY batch_date
