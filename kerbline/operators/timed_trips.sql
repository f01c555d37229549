-- Each ride's earliest start and end on the grid, if they are 1 to 7200 seconds apart.
WITH earliest AS (
    SELECT * FROM located_events
    WHERE cell_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ride_id, is_start ORDER BY event_time, cell_id) = 1
)
SELECT s.ride_id, s.event_time AS start_time, s.cell_id AS start_cell, e.cell_id AS end_cell,
    s.terminal AS start_terminal, e.terminal AS end_terminal,
    floor((epoch_us(e.event_time) - epoch_us(s.event_time)) / 1000000)::BIGINT AS duration_s
FROM earliest s JOIN earliest e ON s.ride_id = e.ride_id AND s.is_start AND NOT e.is_start
WHERE duration_s BETWEEN 1 AND 7200
