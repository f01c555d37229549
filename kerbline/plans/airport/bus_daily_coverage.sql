-- Pickups at each hour's busiest terminal, and at the previous hour's.
WITH winners AS (
    SELECT hour_end_ms, terminal FROM located_events
    WHERE terminal IS NOT NULL
    GROUP BY hour_end_ms, terminal
    QUALIFY row_number() OVER (PARTITION BY hour_end_ms ORDER BY count(*) DESC, terminal DESC) = 1
)
SELECT timezone('America/New_York', to_timestamp(e.hour_end_ms // 1000 - 3600))::DATE AS local_date,
    count(*) FILTER (is_start) AS pickups,
    count(*) FILTER (is_start AND e.terminal = same.terminal) AS at_winner,
    count(*) FILTER (is_start AND e.terminal = earlier.terminal) AS at_previous_winner
FROM located_events e
JOIN winners same ON same.hour_end_ms = e.hour_end_ms
LEFT JOIN winners earlier ON earlier.hour_end_ms = e.hour_end_ms - 3600000
WHERE e.terminal IS NOT NULL
GROUP BY ALL
