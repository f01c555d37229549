-- Unbroken runs of popular windows.
WITH runs AS (
    SELECT *, window_end_ms
        - 300000 * row_number() OVER (PARTITION BY cell_id, is_start ORDER BY window_end_ms) AS run
    FROM sliding_cell_counts
    WHERE ride_count >= 20
)
SELECT cell_id, is_start, min(window_end_ms) AS first_end_ms, max(window_end_ms) AS last_end_ms,
    count(*) AS window_count, max(ride_count) AS peak_count,
    first(window_end_ms ORDER BY ride_count DESC, window_end_ms) AS peak_end_ms
FROM runs
GROUP BY cell_id, is_start, run
