WITH landed AS (SELECT DISTINCT batch_date FROM bronze_lines)
SELECT batch_date,
    count(*) FILTER (len(errors) = 0) AS valid_rows,
    count(*) FILTER (len(errors) > 0) AS invalid_rows,
    count(*) FILTER ('fare_non_negative' IN errors) AS fare_non_negative,
    count(*) FILTER ('positive_distance' IN errors) AS positive_distance,
    count(*) FILTER ('passenger_count_range' IN errors) AS passenger_count_range,
    count(*) FILTER ('pickup_before_dropoff' IN errors) AS pickup_before_dropoff,
    count(*) FILTER ('required_trip_id' IN errors) AS required_trip_id,
    count(*) FILTER ('required_tpep_pickup_datetime' IN errors) AS required_tpep_pickup_datetime,
    count(*) FILTER ('required_tpep_dropoff_datetime' IN errors) AS required_tpep_dropoff_datetime,
    count(*) FILTER ('required_fare_amount' IN errors) AS required_fare_amount,
    count(*) FILTER ('required_trip_distance' IN errors) AS required_trip_distance,
    count(*) FILTER ('schema_corruption' IN errors) AS schema_corruption
FROM (
    SELECT batch_date, validation_errors AS errors
    FROM tagged_lines RIGHT JOIN landed USING (batch_date)
)
GROUP BY batch_date
