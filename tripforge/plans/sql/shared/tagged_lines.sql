-- Every parsed line with the rules that it fails.
SELECT *, list_filter([
    CASE WHEN fare_amount < 0 THEN 'fare_non_negative' END,
    CASE WHEN trip_distance < 0.01 THEN 'positive_distance' END,
    CASE WHEN passenger_count NOT BETWEEN 1 AND 6 THEN 'passenger_count_range' END,
    CASE WHEN tpep_pickup_datetime >= tpep_dropoff_datetime THEN 'pickup_before_dropoff' END,
    CASE WHEN trip_id IS NULL THEN 'required_trip_id' END,
    CASE WHEN tpep_pickup_datetime IS NULL THEN 'required_tpep_pickup_datetime' END,
    CASE WHEN tpep_dropoff_datetime IS NULL THEN 'required_tpep_dropoff_datetime' END,
    CASE WHEN fare_amount IS NULL THEN 'required_fare_amount' END,
    CASE WHEN trip_distance IS NULL THEN 'required_trip_distance' END,
    CASE WHEN _corrupt_record IS NOT NULL THEN 'schema_corruption' END
], lambda name: name IS NOT NULL) AS validation_errors
FROM parsed_lines
