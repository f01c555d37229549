-- Popular places that late events have added to.
SELECT cell_id, window_end_ms, is_start,
    count(*) FILTER (arrival_ms < window_end_ms + 60000) AS on_time_count, count(*) AS ride_count,
    CASE WHEN on_time_count >= 20 THEN 'update' ELSE 'insert' END AS change_kind
FROM sliding_events
GROUP BY cell_id, window_end_ms, is_start
HAVING ride_count >= 20 AND ride_count > on_time_count
