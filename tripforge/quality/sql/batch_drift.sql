WITH binned AS (
    SELECT batch_date AS day, 'fare_amount' AS feature, floor(least(fare_amount / 4, 15)) AS bin
    FROM sound_rows
    UNION ALL
    SELECT batch_date, 'trip_distance', floor(least(trip_distance, 15)) FROM sound_rows
), counted AS (
    SELECT batch_date, feature, bin, count(*) FILTER (day = batch_date) AS own,
        count(*) FILTER (batch_date - day BETWEEN 1 AND 7) AS earlier
    FROM (SELECT DISTINCT day AS batch_date, feature, unnest(range(16)) AS bin FROM binned)
    LEFT JOIN binned USING (feature, bin)
    GROUP BY ALL
), shares AS (
    SELECT batch_date, feature,
        (sum(own) OVER w)::BIGINT AS batch_rows, (sum(earlier) OVER w)::BIGINT AS baseline_rows,
        (own + 1) / (batch_rows + 16) AS p, (earlier + 1) / (baseline_rows + 16) AS q
    FROM counted
    WINDOW w AS (PARTITION BY batch_date, feature)
)
SELECT batch_date, feature, batch_rows, baseline_rows, sum((p - q) * ln(p / q)) AS psi
FROM shares
WHERE baseline_rows > 0
GROUP BY ALL
