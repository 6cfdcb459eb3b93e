WITH daily AS (
    SELECT vendor_id, route_date, sum(try_cast(fare_amount::TEXT AS DECIMAL(38, 20))) AS fare
    FROM current_trips
    GROUP BY ALL
), paired AS (
    SELECT a.*, b.fare AS other, a.route_date - b.route_date AS age,
        a.vendor_id IS NOT DISTINCT FROM b.vendor_id AS is_own
    FROM daily a JOIN daily b ON b.route_date <= a.route_date
)
SELECT vendor_id, route_date, round(fare, 2)::DOUBLE AS total_fare,
    round(sum(other) FILTER (is_own AND age <= 6), 2)::DOUBLE AS fare_7d,
    round(sum(other) FILTER (is_own), 2)::DOUBLE AS running_fare,
    total_fare / nullif(round(sum(other) FILTER (is_own AND age = 7), 2), 0) AS week_ratio,
    total_fare / nullif(round(sum(other) FILTER (age = 0), 2), 0) AS day_share
FROM paired
GROUP BY vendor_id, route_date, fare
