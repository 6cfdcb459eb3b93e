SELECT * EXCLUDE (validation_errors), unnest(validation_errors) AS rule_name
FROM tagged_rows
