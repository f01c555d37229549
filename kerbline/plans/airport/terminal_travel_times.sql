-- The median and 90th percentile of trips from and to each terminal, by local starting hour.
WITH legs AS (
    SELECT start_terminal AS terminal, 'from' AS direction, start_time, duration_s FROM timed_trips
    UNION ALL
    SELECT end_terminal, 'to', start_time, duration_s FROM timed_trips
)
SELECT terminal, direction, hour(timezone('America/New_York', start_time))::INT AS start_hour,
    count(*) AS trip_count,
    list_sort(list(duration_s))[(count(*) + 1) // 2] AS median_s,
    list_sort(list(duration_s))[(9 * count(*) + 9) // 10] AS p90_s
FROM legs
WHERE terminal IS NOT NULL
GROUP BY terminal, direction, start_hour
