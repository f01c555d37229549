-- Sets of popular places connected in space and time, each named after its least member.
WITH RECURSIVE spots AS (
    SELECT *, row_number() OVER (ORDER BY window_end_ms, cell_id, is_start) AS spot
    FROM sliding_cell_counts
    WHERE ride_count >= 20
), touching AS (
    SELECT a.spot, b.spot AS neighbour
    FROM spots a JOIN spots b USING (is_start)
    WHERE abs(a.window_end_ms - b.window_end_ms) <= 300000
        AND abs(a.cell_id % 250 - b.cell_id % 250) <= 1
        AND abs(a.cell_id // 250 - b.cell_id // 250) <= 1
), reached(origin, spot) AS (
    SELECT spot, spot FROM touching GROUP BY spot HAVING min(neighbour) = spot
    UNION
    SELECT origin, neighbour FROM reached JOIN touching USING (spot)
), regions AS (
    SELECT spot, min(origin) AS region FROM reached GROUP BY spot
)
SELECT is_start, min(window_end_ms) AS first_end_ms, arg_min(cell_id, spot) AS first_cell,
    max(window_end_ms) AS last_end_ms, count(*) AS spot_count,
    count(DISTINCT cell_id) AS cell_count, max(ride_count) AS peak_count
FROM spots JOIN regions USING (spot)
GROUP BY is_start, region
