-- The rides whose straight path crosses each cell.
WITH spans AS (
    SELECT start_cell, end_cell % 250 - start_cell % 250 AS dx,
        end_cell // 250 - start_cell // 250 AS dy, greatest(abs(dx), abs(dy)) AS n
    FROM city_rides
), steps AS (
    SELECT *, unnest(range(n + 1)) AS i FROM spans
)
SELECT CASE WHEN n = 0 THEN start_cell
        ELSE start_cell + floor((2 * i * dx + n) / (2 * n))
            + 250 * floor((2 * i * dy + n) / (2 * n))
    END::INT AS cell_id,
    count(*) AS ride_count
FROM steps
GROUP BY ALL
