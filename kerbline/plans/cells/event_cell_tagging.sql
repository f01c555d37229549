-- Each event's own point, its cell, the cell's centre and its terminal.
SELECT ride_id, is_start, event_ms,
    CASE WHEN is_start THEN start_lon ELSE end_lon END AS lon,
    CASE WHEN is_start THEN start_lat ELSE end_lat END AS lat,
    cell_id, (-74.05e0 + (cell_id % 250 + 0.5e0) * 0.0014e0)::FLOAT AS centre_lon,
    (41e0 - (cell_id // 250 + 0.5e0) * 0.00125e0)::FLOAT AS centre_lat,
    coalesce(terminal, 'NOT_A_TERMINAL') AS terminal
FROM located_events
