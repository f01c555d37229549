-- Events per terminal and hour, from the ride files.
WITH counts AS (
    SELECT terminal, (floor(event_ms / 3600000)::BIGINT + 1) * 3600000 AS window_end_ms,
        count(*) AS ride_count
    FROM file_events JOIN terminal_cells USING (cell_id)
    GROUP BY ALL
)
SELECT terminal, ride_count,
    hour(timezone('America/New_York', to_timestamp(window_end_ms // 1000)))::INT AS hour_of_day,
    window_end_ms
FROM counts
