-- Events per cell, kind and sliding quarter hour.
SELECT cell_id, window_end_ms, is_start, count(*) AS ride_count FROM sliding_events GROUP BY ALL
