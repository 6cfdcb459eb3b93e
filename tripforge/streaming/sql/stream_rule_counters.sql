SELECT vendor_id, rule_name, count(*) AS failed_rows,
    min(batch_date) AS first_batch, max(batch_date) AS last_batch
FROM (SELECT *, unnest(validation_errors) AS rule_name FROM tagged_rows)
GROUP BY ALL
