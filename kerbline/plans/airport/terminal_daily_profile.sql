-- The hourly series summarised by kind of day and local hour.
WITH ranked AS (
    SELECT *, timezone('America/New_York', to_timestamp(window_end_ms // 1000)) AS local_end,
        row_number() OVER (PARTITION BY window_end_ms ORDER BY ride_count DESC, terminal DESC)
            AS place
    FROM terminal_series
)
SELECT terminal, isodow(local_end) >= 6 AS is_weekend, hour(local_end)::INT AS hour_of_day,
    count(*) AS window_count, avg(ride_count) AS mean_count, max(ride_count) AS max_count,
    count(*) FILTER (place = 1 AND ride_count > 0) AS win_count
FROM ranked
GROUP BY ALL
