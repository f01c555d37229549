-- Each ride's earliest start event beside its earliest end event.
WITH earliest AS (
    SELECT * FROM located_events
    QUALIFY row_number() OVER (
        PARTITION BY ride_id, is_start ORDER BY event_time, cell_id NULLS LAST) = 1
)
SELECT ride_id, s.event_ms AS start_ms, e.event_ms AS end_ms,
    s.cell_id AS start_cell, e.cell_id AS end_cell, end_ms - start_ms AS duration_ms,
    CASE WHEN start_ms IS NULL THEN 'no_start' WHEN end_ms IS NULL THEN 'no_end'
        WHEN duration_ms < 0 THEN 'reversed' ELSE 'complete' END AS status
FROM (SELECT * FROM earliest WHERE is_start) s
FULL JOIN (SELECT * FROM earliest WHERE NOT is_start) e USING (ride_id)
