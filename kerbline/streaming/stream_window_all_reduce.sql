-- Each closed hour's total over all cells, and its busiest cell.
SELECT hour_end_ms AS window_end_ms, count(*) AS cell_count, sum(events)::BIGINT AS ride_count,
    first(cell_id ORDER BY events DESC, cell_id DESC) AS top_cell, max(events) AS top_count
FROM (
    SELECT hour_end_ms, cell_id, count(*) AS events
    FROM closed_hour_events WHERE cell_id IS NOT NULL GROUP BY ALL
)
GROUP BY hour_end_ms
