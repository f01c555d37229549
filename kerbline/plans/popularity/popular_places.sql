-- Cells with at least 20 events of one kind in a sliding quarter hour, from the ride files.
WITH windowed AS (
    SELECT *, (floor(event_ms / 300000)::BIGINT + unnest([1, 2, 3])) * 300000 AS window_end_ms
    FROM file_events
    WHERE start_cell IS NOT NULL AND end_cell IS NOT NULL
)
SELECT cell_id, (-74.05e0 + (cell_id % 250 + 0.5e0) * 0.0014e0)::FLOAT AS lon,
    (41e0 - (cell_id // 250 + 0.5e0) * 0.00125e0)::FLOAT AS lat,
    window_end_ms, is_start, count(*) AS ride_count
FROM windowed
GROUP BY cell_id, window_end_ms, is_start
HAVING count(*) >= 20
