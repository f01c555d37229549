-- Cells that have at least 20 events together with their eight neighbours.
SELECT own.cell_id, is_start, window_end_ms, own.ride_count,
    sum(other.ride_count)::BIGINT AS nearby_count
FROM sliding_cell_counts own JOIN sliding_cell_counts other USING (is_start, window_end_ms)
WHERE abs(own.cell_id % 250 - other.cell_id % 250) <= 1
    AND abs(own.cell_id // 250 - other.cell_id // 250) <= 1
GROUP BY ALL
HAVING nearby_count >= 20
