WITH RECURSIVE busy AS (
    SELECT floor(pickup_longitude * 256)::BIGINT AS x, floor(pickup_latitude * 256)::BIGINT AS y,
        count(*) AS trips
    FROM current_trips
    WHERE pickup_longitude <> 0 AND pickup_latitude <> 0
    GROUP BY x, y
    QUALIFY trips >= 3 AND trips * 1000 >= sum(trips) OVER ()
), reached AS (
    SELECT x AS cell_x, y AS cell_y, trips AS cell_trips, x, y, trips FROM busy
    UNION
    SELECT cell_x, cell_y, cell_trips, busy.*
    FROM reached JOIN busy ON abs(reached.x - busy.x) <= 1 AND abs(reached.y - busy.y) <= 1
)
SELECT cell_x, cell_y, cell_trips, min(x) AS region_x, first(y ORDER BY x, y) AS region_y,
    count(*) AS region_cells, sum(trips)::BIGINT AS region_trips
FROM reached
GROUP BY ALL
