-- Rides per route, with the opposite route's rides and the share of the origin.
WITH routes AS (
    SELECT start_cell, end_cell, count(*) AS ride_count FROM city_rides GROUP BY ALL
)
SELECT forth.*, coalesce(back.ride_count, 0) AS return_count,
    forth.ride_count / sum(forth.ride_count) OVER (PARTITION BY forth.start_cell) AS origin_share
FROM routes forth
LEFT JOIN routes back ON back.start_cell = forth.end_cell AND back.end_cell = forth.start_cell
