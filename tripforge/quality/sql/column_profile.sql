WITH cells AS (
    UNPIVOT (
        SELECT batch_date, {
            kind: typeof(COLUMNS(* EXCLUDE (batch_date, _corrupt_record))),
            written: COLUMNS(* EXCLUDE (batch_date, _corrupt_record))::VARCHAR
        }
        FROM trips_raw
    ) ON COLUMNS(* EXCLUDE (batch_date)) INTO NAME column_name VALUE cell
), typed AS (
    SELECT *, CASE WHEN cell.kind IN ('INTEGER', 'DOUBLE') THEN cell.written::DOUBLE END AS number
    FROM cells
)
SELECT batch_date, column_name, count(*) AS row_count,
    count(*) - count(cell.written) AS null_count,
    count(DISTINCT coalesce((number + 0.0)::VARCHAR, cell.written)) AS distinct_count,
    min(number) FILTER (isfinite(number)) AS min_value,
    max(number) FILTER (isfinite(number)) AS max_value,
    avg(number) FILTER (isfinite(number)) AS mean_value,
    (max(length(cell.written)) FILTER (cell.kind = 'VARCHAR'))::INTEGER AS max_length
FROM typed
GROUP BY ALL
