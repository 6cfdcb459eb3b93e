SELECT *, len(validation_errors) = 0 AS is_valid
FROM tagged_rows
