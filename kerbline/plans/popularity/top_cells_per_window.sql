-- The ten busiest cells per window and kind of event.
SELECT window_end_ms, is_start,
    row_number() OVER (PARTITION BY window_end_ms, is_start ORDER BY ride_count DESC, cell_id)::INT
        AS cell_rank,
    cell_id, ride_count
FROM sliding_cell_counts
QUALIFY cell_rank <= 10
