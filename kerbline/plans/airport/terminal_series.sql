-- Every terminal's count in every hour from the first to the last with a terminal event.
WITH hours AS (
    SELECT unnest(generate_series(min(hour_end_ms), max(hour_end_ms), 3600000)) AS hour_end_ms
    FROM located_events
    WHERE terminal IS NOT NULL
), slots AS (
    SELECT unnest((SELECT list(terminal) FROM terminal_cells)) AS terminal, hour_end_ms FROM hours
)
SELECT terminal, hour_end_ms AS window_end_ms, count(ride_id) AS ride_count
FROM slots LEFT JOIN located_events USING (terminal, hour_end_ms)
GROUP BY ALL
