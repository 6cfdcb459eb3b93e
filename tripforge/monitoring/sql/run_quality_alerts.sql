WITH kept AS (
    SELECT site_id, ingestion_date, invalid_rows, valid_rows + invalid_rows AS checked_rows
    FROM readable_reports
    WHERE ingestion_date IS NOT NULL AND checked_rows > 0
    QUALIFY file_name = max(file_name) OVER (PARTITION BY site_id, ingestion_date)
), compared AS (
    SELECT site_id, ingestion_date, checked_rows, invalid_rows / checked_rows AS invalid_share,
        IF(count(*) OVER w >= 3, sum(invalid_rows) OVER w / sum(checked_rows) OVER w, NULL)
            AS baseline_share,
        IF(count(*) OVER w >= 3, avg(checked_rows) OVER w, NULL) AS baseline_rows
    FROM kept
    WINDOW w AS (
        PARTITION BY site_id ORDER BY ingestion_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
)
SELECT *, coalesce(invalid_share > 2 * baseline_share, false) AS quality_alert,
    coalesce(checked_rows < baseline_rows / 2, false) AS volume_alert
FROM compared
