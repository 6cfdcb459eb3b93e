WITH rates AS (
    SELECT trip_id, vendor_id, floor(trip_distance)::BIGINT AS mile_band,
        fare_amount / trip_distance AS fare_per_mile
    FROM current_trips
), fenced AS (
    SELECT *, quantile_cont(fare_per_mile, 0.25) OVER peers AS q1,
        quantile_cont(fare_per_mile, 0.75) OVER peers AS q3
    FROM rates
    WINDOW peers AS (PARTITION BY vendor_id, mile_band)
    QUALIFY count(*) OVER peers >= 10
)
SELECT *, IF(fare_per_mile > q3, 'high', 'low') AS side
FROM fenced
WHERE fare_per_mile > q3 + 3 * (q3 - q1) OR fare_per_mile < q1 - 3 * (q3 - q1)
