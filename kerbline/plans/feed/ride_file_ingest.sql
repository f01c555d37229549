-- The valid ride lines as typed events.
SELECT file_name, ride_id, is_start, event_ms, start_lon, start_lat, end_lon, end_lat
FROM file_events
