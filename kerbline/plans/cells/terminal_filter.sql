-- The events that lie at a terminal.
SELECT ride_id, is_start, event_ms, cell_id, terminal FROM located_events WHERE terminal IS NOT NULL
