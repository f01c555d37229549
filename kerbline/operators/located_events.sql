-- The events that say what happened and when, with their cells.
SELECT * FROM gridded_events WHERE is_start IS NOT NULL AND event_time IS NOT NULL
