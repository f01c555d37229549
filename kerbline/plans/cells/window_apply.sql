-- Each cell-hour's events, busiest minute and longest lull.
WITH measured AS (
    SELECT cell_id, hour_end_ms, event_ms,
        count(*) OVER (in_time RANGE BETWEEN CURRENT ROW AND 59999 FOLLOWING) AS in_minute,
        event_ms - coalesce(lag(event_ms) OVER in_time, hour_end_ms - 3600000) AS lull_ms
    FROM located_events
    WHERE cell_id IS NOT NULL
    WINDOW in_time AS (PARTITION BY cell_id, hour_end_ms ORDER BY event_ms)
)
SELECT cell_id, hour_end_ms AS window_end_ms, count(*) AS ride_count,
    max(in_minute) AS peak_minute_count,
    greatest(max(lull_ms), hour_end_ms - max(event_ms)) AS longest_lull_ms
FROM measured
GROUP BY cell_id, hour_end_ms
