-- Faulty rows per UTC day of arrival.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ride_id, is_start ORDER BY arrival_time) AS sighting
    FROM gridded_events
)
SELECT timezone('UTC', arrival_time)::DATE AS arrival_date, count(*) AS row_count,
    count(*) FILTER (is_start IS NULL OR event_time IS NULL) AS incomplete_rows,
    count(*) FILTER ((isnan(start_lon) OR isnan(start_lat) OR isnan(end_lon) OR isnan(end_lat))
        IS NOT FALSE) AS no_fix_rows,
    count(*) FILTER ((start_lon = 0 AND start_lat = 0) OR (end_lon = 0 AND end_lat = 0))
        AS zero_point_rows,
    count(*) FILTER (start_cell IS NULL OR end_cell IS NULL) AS outside_rows,
    count(*) FILTER (epoch_us(arrival_time) - epoch_us(event_time) > 60000000) AS delayed_rows,
    count(*) FILTER (is_start IS NOT NULL AND sighting > 1) AS repeat_rows
FROM numbered
GROUP BY ALL
