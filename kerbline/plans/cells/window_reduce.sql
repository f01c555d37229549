-- The farthest ride per cell, kind of event and hour.
SELECT cell_id, is_start, hour_end_ms AS window_end_ms, ride_id,
    abs(start_cell % 250 - end_cell % 250) + abs(start_cell // 250 - end_cell // 250) AS grid_steps
FROM located_events
WHERE start_cell IS NOT NULL AND end_cell IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cell_id, is_start, hour_end_ms ORDER BY grid_steps DESC, ride_id DESC) = 1
