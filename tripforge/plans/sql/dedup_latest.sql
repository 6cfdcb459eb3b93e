SELECT *
FROM batch_trips
