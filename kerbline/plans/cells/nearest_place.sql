-- Each event on the grid with the nearest listed place within 200 metres.
WITH points AS (
    SELECT ride_id, is_start, event_ms, lon::DOUBLE AS lon, lat::DOUBLE AS lat
    FROM event_cell_tagging
    WHERE cell_id IS NOT NULL
), centres AS (
    SELECT entry_id, -74.05e0 + (grid_cell % 250 + 0.5e0) * 0.0014e0 AS place_lon,
        41e0 - (grid_cell // 250 + 0.5e0) * 0.00125e0 AS place_lat
    FROM place_cells
    WHERE grid_cell BETWEEN 0 AND 99999
), nearest AS (
    SELECT lon, lat, entry_id,
        sqrt((84300 * (lon - place_lon)) ^ 2 + (111200 * (lat - place_lat)) ^ 2) AS distance_m
    FROM (SELECT DISTINCT lon, lat FROM points)
    JOIN centres ON place_lat BETWEEN lat - 0.002 AND lat + 0.002
    WHERE distance_m <= 200
    QUALIFY row_number() OVER (PARTITION BY lon, lat ORDER BY round(distance_m, 3), entry_id) = 1
)
SELECT ride_id, is_start, event_ms, entry_id, distance_m
FROM points LEFT JOIN nearest USING (lon, lat)
