-- The first message of each event, among those that arrived within the hour.
SELECT ride_id, is_start, event_ms, start_lon, start_lat, end_lon, end_lat, arrival_ms
FROM located_events
WHERE epoch_us(arrival_time) < epoch_us(event_time) + 3600000000
QUALIFY row_number() OVER (
    PARTITION BY ride_id, is_start, event_ms
    ORDER BY arrival_time, start_lon NULLS FIRST, start_lat NULLS FIRST,
        end_lon NULLS FIRST, end_lat NULLS FIRST) = 1
