-- Every start of a ride with every end of it up to two hours later.
SELECT s.ride_id, s.event_ms AS start_ms, e.event_ms AS end_ms, end_ms - start_ms AS duration_ms
FROM stream_ride_dedup s
JOIN stream_ride_dedup e ON s.ride_id = e.ride_id AND s.is_start AND NOT e.is_start
WHERE duration_ms BETWEEN 0 AND 7200000
