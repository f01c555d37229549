-- The pickups for which no drop-off in time was known a minute after their deadline.
SELECT DISTINCT ride_id, event_ms AS start_ms, event_ms + 7200000 AS deadline_ms
FROM located_events s
WHERE is_start AND arrival_ms < event_ms + 7260000
    AND event_ms + 7260000 <= (SELECT max(epoch_us(event_time) // 1000) FROM ride_events)
    AND NOT EXISTS (
        SELECT 1 FROM located_events e
        WHERE e.ride_id = s.ride_id AND NOT e.is_start AND e.arrival_ms < s.event_ms + 7260000
            AND e.event_ms BETWEEN s.event_ms AND s.event_ms + 7200000)
