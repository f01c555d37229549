-- Each taxi's rides, grouped wherever less than four hours pass without one.
WITH rides AS (
    SELECT taxi_id, ride_id, min(event_ms) FILTER (is_start) AS began,
        min(event_ms) FILTER (NOT is_start) AS ended
    FROM located_events WHERE taxi_id IS NOT NULL
    GROUP BY taxi_id, ride_id HAVING began <= ended
), reached AS (
    SELECT *, max(ended) OVER (PARTITION BY taxi_id ORDER BY began, ride_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
    FROM rides
), numbered AS (
    SELECT *, count(*) FILTER (began - busy_until >= 14400000)
        OVER (PARTITION BY taxi_id ORDER BY began) AS shift
    FROM reached
)
SELECT taxi_id, min(began) AS start_ms, max(ended) AS end_ms, count(*) AS ride_count,
    sum(greatest(ended - greatest(began, busy_until), 0))::BIGINT AS occupied_ms,
    end_ms - start_ms - occupied_ms AS empty_ms
FROM numbered GROUP BY taxi_id, shift
