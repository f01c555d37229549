-- Every row of the feed with the cells of both its points, its own cell and its terminal.
WITH widened AS (
    SELECT *, start_lon::DOUBLE AS x0, start_lat::DOUBLE AS y0,
        end_lon::DOUBLE AS x1, end_lat::DOUBLE AS y1
    FROM ride_events
), cells AS (
    SELECT * EXCLUDE (x0, y0, x1, y1),
        CASE WHEN x0 BETWEEN -74.05e0 AND -73.7e0 AND y0 BETWEEN 40.5e0 AND 41e0
            THEN (least(floor((x0 + 74.05e0) / 0.0014e0), 249)
                + 250 * least(floor((41e0 - y0) / 0.00125e0), 399))::INT END AS start_cell,
        CASE WHEN x1 BETWEEN -74.05e0 AND -73.7e0 AND y1 BETWEEN 40.5e0 AND 41e0
            THEN (least(floor((x1 + 74.05e0) / 0.0014e0), 249)
                + 250 * least(floor((41e0 - y1) / 0.00125e0), 399))::INT END AS end_cell,
        CASE WHEN is_start THEN start_cell ELSE end_cell END AS cell_id
    FROM widened
)
SELECT cells.*, terminal,
    epoch_us(event_time) // 1000 AS event_ms, epoch_us(arrival_time) // 1000 AS arrival_ms,
    (floor(event_ms / 3600000)::BIGINT + 1) * 3600000 AS hour_end_ms
FROM cells LEFT JOIN terminal_cells USING (cell_id)
