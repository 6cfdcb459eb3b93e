SELECT *, array_to_string(validation_errors, ',') AS validation_reason
FROM tagged_rows
WHERE len(validation_errors) > 0
