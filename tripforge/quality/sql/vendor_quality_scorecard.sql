WITH vendors AS (
    SELECT batch_date, vendor_id, count(*) AS row_count,
        count(*) FILTER (len(validation_errors) > 0) AS invalid_rows
    FROM tagged_rows
    GROUP BY ALL
), worst AS (
    SELECT batch_date, vendor_id, rule_name, count(*) AS failures
    FROM (SELECT *, unnest(validation_errors) AS rule_name FROM tagged_rows)
    GROUP BY batch_date, vendor_id, rule_name
    QUALIFY row_number() OVER (
        PARTITION BY batch_date, vendor_id
        ORDER BY failures DESC, list_position([
            'fare_non_negative', 'positive_distance', 'passenger_count_range',
            'pickup_before_dropoff', 'required_trip_id', 'required_tpep_pickup_datetime',
            'required_tpep_dropoff_datetime', 'required_fare_amount', 'required_trip_distance',
            'schema_corruption'
        ], rule_name)
    ) = 1
)
SELECT v.*, invalid_rows / row_count AS invalid_share, rule_name AS top_rule,
    coalesce(failures, 0) AS top_rule_rows,
    (rank() OVER (PARTITION BY v.batch_date ORDER BY invalid_share))::INTEGER AS quality_rank
FROM vendors v
LEFT JOIN worst w ON v.batch_date = w.batch_date AND v.vendor_id IS NOT DISTINCT FROM w.vendor_id
