-- The valid raw rows, repeats included.
SELECT * EXCLUDE (_corrupt_record, validation_errors)
FROM tagged_rows
WHERE len(validation_errors) = 0
