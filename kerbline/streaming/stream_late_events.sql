-- The events that arrived after at least one of their windows had closed.
SELECT ride_id, is_start, event_ms, arrival_ms,
    len([step FOR step IN [1, 2, 3]
        IF arrival_ms >= (floor(event_ms / 300000) + step) * 300000 + 60000])::INT
        AS missed_sliding,
    arrival_ms >= hour_end_ms + 60000 AS missed_hourly
FROM located_events
WHERE missed_sliding > 0 OR missed_hourly
