SELECT current_trips.* EXCLUDE (route_date, secs), first_batch_date
FROM current_trips
JOIN (SELECT trip_id, min(batch_date) AS first_batch_date FROM sound_rows GROUP BY trip_id)
    USING (trip_id)
