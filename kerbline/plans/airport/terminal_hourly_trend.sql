-- The hourly series with its changes and its moving average.
SELECT *, ride_count - lag(ride_count, 1) OVER in_time AS change_1h,
    ride_count - lag(ride_count, 24) OVER in_time AS change_24h,
    avg(ride_count) OVER (in_time ROWS 23 PRECEDING) AS mean_24h
FROM terminal_series
WINDOW in_time AS (PARTITION BY terminal ORDER BY window_end_ms)
