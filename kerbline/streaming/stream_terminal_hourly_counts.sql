-- Events that arrived in time, per terminal and closed hour.
SELECT terminal, count(*) AS ride_count,
    hour(timezone('America/New_York', to_timestamp(hour_end_ms // 1000)))::INT AS hour_of_day,
    hour_end_ms AS window_end_ms
FROM closed_hour_events
WHERE terminal IS NOT NULL
GROUP BY terminal, hour_end_ms
