-- The busiest place of each site in each closed hour.
SELECT site, hour_end_ms AS window_end_ms, place, count(*) AS ride_count
FROM closed_hour_events JOIN first_entries USING (cell_id)
GROUP BY site, hour_end_ms, place
QUALIFY row_number() OVER (PARTITION BY site, hour_end_ms ORDER BY count(*) DESC, place DESC) = 1
