-- The valid ride lines as typed events, with the cells of both their points.
WITH typed AS (
    SELECT line_id, file_name, try_cast(f[1] AS BIGINT) AS ride_id,
        lower(f[2]) = 'true' AS is_start, epoch_ms(try_cast(f[3] AS TIMESTAMPTZ)) AS event_ms,
        try_cast(f[4] AS FLOAT) AS start_lon, try_cast(f[5] AS FLOAT) AS start_lat,
        try_cast(f[6] AS FLOAT) AS end_lon, try_cast(f[7] AS FLOAT) AS end_lat,
        start_lon::DOUBLE AS x0, start_lat::DOUBLE AS y0,
        end_lon::DOUBLE AS x1, end_lat::DOUBLE AS y1
    FROM checked_lines
    WHERE outcome = 'valid'
)
SELECT * EXCLUDE (x0, y0, x1, y1),
    CASE WHEN x0 BETWEEN -74.05e0 AND -73.7e0 AND y0 BETWEEN 40.5e0 AND 41e0
        THEN (least(floor((x0 + 74.05e0) / 0.0014e0), 249)
            + 250 * least(floor((41e0 - y0) / 0.00125e0), 399))::INT END AS start_cell,
    CASE WHEN x1 BETWEEN -74.05e0 AND -73.7e0 AND y1 BETWEEN 40.5e0 AND 41e0
        THEN (least(floor((x1 + 74.05e0) / 0.0014e0), 249)
            + 250 * least(floor((41e0 - y1) / 0.00125e0), 399))::INT END AS end_cell,
    CASE WHEN is_start THEN start_cell ELSE end_cell END AS cell_id
FROM typed
