-- Drop-offs less pickups per cell and hour, with their running sum.
SELECT cell_id, hour_end_ms AS window_end_ms, count(*) FILTER (is_start) AS pickups,
    count(*) FILTER (NOT is_start) AS dropoffs, dropoffs - pickups AS net_flow,
    sum(net_flow) OVER (PARTITION BY cell_id ORDER BY hour_end_ms)::BIGINT AS balance
FROM located_events
WHERE cell_id IS NOT NULL
GROUP BY cell_id, hour_end_ms
