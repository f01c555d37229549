-- Cells with at least 20 events of one kind in a sliding quarter hour, from the stored feed.
SELECT cell_id, (-74.05e0 + (cell_id % 250 + 0.5e0) * 0.0014e0)::FLOAT AS lon,
    (41e0 - (cell_id // 250 + 0.5e0) * 0.00125e0)::FLOAT AS lat,
    window_end_ms, is_start, ride_count
FROM sliding_cell_counts
WHERE ride_count >= 20
