-- The ended spells of punctual pickups in each cell.
WITH pickups AS (
    SELECT cell_id, epoch_us(event_time) AS event_us, count(*) AS copies FROM located_events
    WHERE is_start AND cell_id IS NOT NULL AND epoch_us(arrival_time) < event_us + 60000000
    GROUP BY ALL
), gaps AS (
    SELECT *, event_us - lag(event_us) OVER (PARTITION BY cell_id ORDER BY event_us) AS gap_us
    FROM pickups
), spells AS (
    SELECT *, count(*) FILTER (gap_us > 300000000) OVER (PARTITION BY cell_id ORDER BY event_us)
        AS spell
    FROM gaps
)
SELECT cell_id, min(event_us) // 1000 AS first_ms, max(event_us) // 1000 AS last_ms,
    sum(copies)::BIGINT AS pickup_count
FROM spells
GROUP BY cell_id, spell
HAVING max(event_us) + 360000000 <= (SELECT max(epoch_us(event_time)) FROM ride_events)
