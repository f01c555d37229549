-- For each airport pickup, the other pickups close to it in time and destination.
WITH kept AS (
    SELECT ride_id, terminal, event_ms AS pickup_ms, end_cell FROM city_rides
    WHERE terminal IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY event_time, start_cell, end_cell) = 1
)
SELECT own.*, count(*) - 1 AS partner_count
FROM kept own JOIN kept other ON own.terminal = other.terminal
    AND abs(own.pickup_ms - other.pickup_ms) <= 300000
    AND abs(own.end_cell % 250 - other.end_cell % 250) <= 3
    AND abs(own.end_cell // 250 - other.end_cell // 250) <= 3
GROUP BY ALL
