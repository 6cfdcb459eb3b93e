WITH steps AS (
    SELECT site_id, ingestion_date, step ->> 'name' AS step_name,
        (step ->> 'duration_seconds')::DOUBLE AS secs
    FROM (SELECT *, unnest(json_extract(doc, '$.steps[*]')) AS step FROM readable_reports)
)
SELECT ingestion_date, step_name, count(*) AS step_runs, sum(secs) AS total_seconds,
    quantile_cont(secs, 0.5) AS median_seconds, quantile_cont(secs, 0.95) AS p95_seconds,
    max(secs) AS max_seconds, first(site_id ORDER BY secs DESC, site_id) AS slowest_site_id
FROM steps
WHERE step_name IS NOT NULL AND secs IS NOT NULL
GROUP BY ALL
