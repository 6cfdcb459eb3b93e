WITH measured AS (
    SELECT *, CASE
        WHEN pickup_longitude <> 0 AND pickup_latitude <> 0
            AND dropoff_longitude <> 0 AND dropoff_latitude <> 0
        THEN 2 * 3958.8 * asin(sqrt(
            sin(radians(dropoff_latitude - pickup_latitude) / 2) ** 2
            + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
                * sin(radians(dropoff_longitude - pickup_longitude) / 2) ** 2))
    END AS straight_miles
    FROM current_trips
)
SELECT trip_id, batch_date, secs AS duration_seconds, straight_miles, list_filter([
    IF(secs > 480 * 60, 'too_long', NULL),
    IF(36 * trip_distance > secs, 'too_fast', NULL),
    IF(route_date > batch_date, 'future_pickup', NULL),
    IF(straight_miles IS NULL, 'no_position', NULL),
    IF(trip_distance < 0.9 * straight_miles, 'shorter_than_straight', NULL),
    IF(tip_amount < 0, 'negative_tip', NULL)
], lambda name: name IS NOT NULL) AS flags
FROM measured
WHERE len(flags) > 0
