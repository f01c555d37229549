-- The events that arrived in time for their hour, in the hours that have closed.
SELECT * FROM located_events
WHERE arrival_ms < hour_end_ms + 60000
    AND hour_end_ms + 60000 <= (SELECT max(epoch_us(event_time) // 1000) FROM ride_events)
