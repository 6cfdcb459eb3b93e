WITH clock AS (
    SELECT unnest(range(min(batch_date), max(batch_date) + 1, INTERVAL 1 HOUR))::TIMESTAMPTZ
        AS hour_start
    FROM trips_raw
), zones AS (
    SELECT DISTINCT pickup_zone AS zone_name FROM current_trips WHERE pickup_zone IS NOT NULL
), departures AS (
    SELECT pickup_zone AS zone_name, date_trunc('hour', tpep_pickup_datetime) AS hour_start,
        count(*) AS departed
    FROM current_trips GROUP BY ALL
), arrivals AS (
    SELECT dropoff_zone AS zone_name, date_trunc('hour', tpep_dropoff_datetime) AS hour_start,
        count(*) AS arrived
    FROM current_trips GROUP BY ALL
)
SELECT zone_name, hour_start, coalesce(departed, 0) AS pickups, coalesce(arrived, 0) AS dropoffs,
    dropoffs - pickups AS net_inflow
FROM (FROM zones, clock)
LEFT JOIN departures USING (zone_name, hour_start)
LEFT JOIN arrivals USING (zone_name, hour_start)
