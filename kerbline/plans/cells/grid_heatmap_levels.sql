-- Pickups and drop-offs per block of four sizes, by local hour and, as hour -1, in all.
WITH sized AS (
    SELECT *, unnest([1, 5, 25, 125]) AS block_size FROM located_events WHERE cell_id IS NOT NULL
), timed AS (
    SELECT *, unnest([hour(timezone('America/New_York', event_time))::INT, -1]) AS local_hour
    FROM sized
)
SELECT block_size, cell_id % 250 // block_size AS block_x, cell_id // 250 // block_size AS block_y,
    local_hour, count(*) FILTER (is_start) AS pickups, count(*) FILTER (NOT is_start) AS dropoffs
FROM timed
GROUP BY ALL
