WITH verdicts AS (
    SELECT profile_name, batch_date, len(validation_errors) = 0 AS passes_now, coalesce(
        trip_id IS NOT NULL AND _corrupt_record IS NULL
        AND tpep_pickup_datetime < tpep_dropoff_datetime
        AND fare_amount >= min_fare_amount AND trip_distance >= min_trip_distance
        AND coalesce(passenger_count BETWEEN passenger_count_min AND passenger_count_max, true),
        false) AS passes
    FROM tagged_rows, rule_profiles
)
SELECT profile_name, batch_date,
    count(*) FILTER (passes) AS valid_rows, count(*) FILTER (NOT passes) AS invalid_rows,
    count(*) FILTER (passes_now AND NOT passes) AS newly_rejected,
    count(*) FILTER (passes AND NOT passes_now) AS newly_accepted
FROM verdicts
GROUP BY ALL
