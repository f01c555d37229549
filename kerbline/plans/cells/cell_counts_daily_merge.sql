-- Hourly cell counts in one pass, with the days of arrival that contributed.
SELECT cell_id, hour_end_ms AS window_end_ms, count(*) FILTER (is_start) AS pickups,
    count(*) FILTER (NOT is_start) AS dropoffs,
    count(DISTINCT timezone('UTC', arrival_time)::DATE)::INT AS load_count,
    max(timezone('UTC', arrival_time)::DATE) AS last_load
FROM located_events
WHERE cell_id IS NOT NULL
GROUP BY ALL
