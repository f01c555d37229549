-- The events of rides within the city, once for each of their three quarter-hour windows.
SELECT *, (floor(event_ms / 300000)::BIGINT + unnest([1, 2, 3])) * 300000 AS window_end_ms
FROM located_events
WHERE start_cell IS NOT NULL AND end_cell IS NOT NULL
