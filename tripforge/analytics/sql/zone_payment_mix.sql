SELECT pickup_zone,
    count(*) FILTER (paid = 'card') AS card_trips,
    count(*) FILTER (paid = 'cash') AS cash_trips,
    count(*) FILTER (paid = 'no_charge') AS no_charge_trips,
    count(*) FILTER (paid = 'dispute') AS dispute_trips,
    count(*) - card_trips - cash_trips - no_charge_trips - dispute_trips AS other_trips,
    sum(tip_amount) FILTER (is_tipped AND isfinite(tip_amount))
        / nullif(sum(fare_amount) FILTER (is_tipped AND isfinite(fare_amount)), 0) AS card_tip_rate
FROM (
    SELECT *, lower(payment_type) AS paid, paid = 'card' AND tip_amount IS NOT NULL AS is_tipped
    FROM current_trips
)
GROUP BY pickup_zone
