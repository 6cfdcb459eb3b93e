SELECT DISTINCT trip_id, r.batch_date AS rejected_batch, a.batch_date AS accepted_batch,
    (a.batch_date - r.batch_date)::INTEGER AS wait_days
FROM tagged_rows r JOIN sound_rows a USING (trip_id)
WHERE len(r.validation_errors) > 0 AND wait_days BETWEEN 0 AND 3
