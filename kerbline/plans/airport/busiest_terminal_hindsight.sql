-- Each hour's winner among the events that arrived in time, beside its winner among all.
WITH counts AS (
    SELECT hour_end_ms AS window_end_ms, terminal, count(*) AS events,
        count(*) FILTER (arrival_ms < hour_end_ms + 60000) AS on_time
    FROM located_events
    WHERE terminal IS NOT NULL
    GROUP BY ALL
)
SELECT window_end_ms,
    first(terminal ORDER BY on_time DESC, terminal DESC) FILTER (on_time > 0) AS live_terminal,
    first(terminal ORDER BY events DESC, terminal DESC) AS final_terminal,
    sum(events - on_time)::BIGINT AS late_events,
    max(events)
        - coalesce(first(events ORDER BY on_time DESC, terminal DESC) FILTER (on_time > 0), 0)
        AS missed_events
FROM counts
GROUP BY window_end_ms
