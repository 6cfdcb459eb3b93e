WITH charged AS (
    SELECT date_trunc('week', route_date)::DATE AS week_start, vendor_id,
        upper(payment_type) AS payment_type,
        coalesce(try_cast(COLUMNS('_amount$|^extra$|^mta_tax$')::TEXT AS DECIMAL(38, 20)), 0)
    FROM current_trips
)
SELECT grouping(week_start, vendor_id, payment_type)::INTEGER AS rolled_up,
    week_start, vendor_id, payment_type, count(*) AS trip_count,
    round(sum(fare_amount), 2)::DOUBLE AS total_fare,
    round(sum(tip_amount), 2)::DOUBLE AS total_tip,
    round(sum(fare_amount + extra + mta_tax + tip_amount + tolls_amount), 2)::DOUBLE
        AS total_charged
FROM charged
GROUP BY CUBE (week_start, vendor_id, payment_type)
HAVING count(*) > 0
