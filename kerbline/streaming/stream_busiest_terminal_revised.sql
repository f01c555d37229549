-- The busiest terminal of every hour, over the events that arrived within three hours of its end.
SELECT terminal, count(*) AS ride_count,
    hour(timezone('America/New_York', to_timestamp(hour_end_ms // 1000)))::INT AS hour_of_day,
    hour_end_ms AS window_end_ms
FROM located_events
WHERE terminal IS NOT NULL AND arrival_ms < hour_end_ms + 10800000
GROUP BY terminal, hour_end_ms
QUALIFY row_number() OVER (PARTITION BY hour_end_ms ORDER BY count(*) DESC, terminal DESC) = 1
