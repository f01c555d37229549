-- The popular places of the closed windows, over the events that arrived in time.
SELECT cell_id, (-74.05e0 + (cell_id % 250 + 0.5e0) * 0.0014e0)::FLOAT AS lon,
    (41e0 - (cell_id // 250 + 0.5e0) * 0.00125e0)::FLOAT AS lat,
    window_end_ms, is_start, count(*) AS ride_count
FROM sliding_events
WHERE arrival_ms < window_end_ms + 60000
    AND window_end_ms + 60000 <= (SELECT max(epoch_us(event_time) // 1000) FROM ride_events)
GROUP BY cell_id, window_end_ms, is_start
HAVING count(*) >= 20
