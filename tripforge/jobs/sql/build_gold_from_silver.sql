WITH labelled AS (
    SELECT batch_date, tpep_pickup_datetime::DATE AS route_date, unnest([
        {gold_table: 'daily_vendor_revenue', dimension: vendor_id},
        {gold_table: 'zone_distance_summary', dimension: pickup_zone},
        {gold_table: 'pickup_hour_trends', dimension: hour(tpep_pickup_datetime)::VARCHAR},
        {gold_table: 'payment_type_summary', dimension: upper(payment_type)}
    ], recursive := true)
    FROM batch_trips
)
SELECT batch_date, gold_table, count(DISTINCT (route_date, dimension)) AS row_count,
    count(DISTINCT route_date) AS route_dates, count(*) AS trip_total
FROM labelled
GROUP BY ALL
