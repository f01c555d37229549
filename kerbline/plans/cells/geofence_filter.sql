-- The events whose two points are both in the city.
SELECT ride_id, is_start, event_ms, start_lon, start_lat, end_lon, end_lat
FROM located_events
WHERE start_cell IS NOT NULL AND end_cell IS NOT NULL
