-- The rides under way at each full minute.
WITH rides AS (
    SELECT min(epoch_us(event_time)) FILTER (is_start) AS start_us,
        min(epoch_us(event_time)) FILTER (NOT is_start) AS end_us
    FROM ride_events
    GROUP BY ride_id
), minutes AS (
    SELECT *, unnest(generate_series(start_us // 60000000, end_us // 60000000)) * 60000 AS minute_ms
    FROM rides
)
SELECT minute_ms, count(*) AS ride_count
FROM minutes
WHERE minute_ms * 1000 >= start_us AND minute_ms * 1000 < end_us
GROUP BY ALL
