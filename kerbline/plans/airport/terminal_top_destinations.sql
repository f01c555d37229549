-- The ten most frequent destination blocks of each terminal.
WITH counts AS (
    SELECT terminal, end_cell % 250 // 5 AS block_x, end_cell // 250 // 5 AS block_y,
        count(*) AS ride_count
    FROM city_rides
    WHERE terminal IS NOT NULL
    GROUP BY ALL
)
SELECT terminal,
    row_number() OVER (PARTITION BY terminal ORDER BY ride_count DESC, block_y, block_x)::INT
        AS destination_rank,
    block_x, block_y, ride_count,
    ride_count / sum(ride_count) OVER (PARTITION BY terminal) AS ride_share
FROM counts
QUALIFY destination_rank <= 10
