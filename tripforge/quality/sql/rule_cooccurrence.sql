WITH failures AS MATERIALIZED (
    SELECT row_no, unnest(validation_errors) AS rule_name,
        generate_subscripts(validation_errors, 1) AS place
    FROM (SELECT *, row_number() OVER () AS row_no FROM tagged_rows)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY rule_name) AS failing FROM failures
)
SELECT a.rule_name AS rule_a, b.rule_name AS rule_b, a.failing AS a_rows, b.failing AS b_rows,
    count(*) AS both_rows, both_rows / (a_rows + b_rows - both_rows) AS overlap
FROM sized a JOIN sized b ON a.row_no = b.row_no AND a.place < b.place
GROUP BY rule_a, rule_b, a_rows, b_rows
