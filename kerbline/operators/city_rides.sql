-- One row per ride within the city: its start event.
SELECT * FROM located_events WHERE is_start AND start_cell IS NOT NULL AND end_cell IS NOT NULL
