-- Each airport drop-off with the same taxi's next pickup.
WITH dropoffs AS (
    SELECT DISTINCT taxi_id, terminal, event_ms AS dropoff_ms FROM located_events
    WHERE NOT is_start AND terminal IS NOT NULL AND taxi_id IS NOT NULL
), pickups AS (
    SELECT taxi_id, event_ms, max(coalesce(terminal, 'NOT_A_TERMINAL')) AS next_terminal
    FROM located_events
    WHERE is_start
    GROUP BY ALL
)
SELECT dropoffs.*, event_ms - dropoff_ms AS wait_ms, next_terminal
FROM dropoffs ASOF LEFT JOIN pickups ON dropoffs.taxi_id = pickups.taxi_id AND dropoff_ms < event_ms
