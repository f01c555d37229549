-- Per cell and closed window, the taxis whose last event in time was a drop-off there.
WITH windowed AS (
    SELECT *, (floor(event_ms / 300000)::BIGINT + unnest([1, 2, 3])) * 300000 AS window_end_ms
    FROM located_events WHERE taxi_id IS NOT NULL
), latest AS (
    SELECT * FROM windowed
    WHERE arrival_ms < window_end_ms + 60000
        AND window_end_ms + 60000 <= (SELECT max(epoch_us(event_time) // 1000) FROM ride_events)
    QUALIFY row_number() OVER (PARTITION BY taxi_id, window_end_ms
        ORDER BY event_time DESC, is_start DESC, end_cell DESC NULLS LAST) = 1
)
SELECT end_cell AS cell_id, window_end_ms, count(*) AS taxi_count
FROM latest WHERE NOT is_start AND end_cell IS NOT NULL
GROUP BY end_cell, window_end_ms
