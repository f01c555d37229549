-- Events, different rides and taxis, and boarding passengers per terminal and hour.
SELECT terminal, hour_end_ms AS window_end_ms,
    hour(timezone('America/New_York', to_timestamp(hour_end_ms // 1000)))::INT AS hour_of_day,
    count(*) AS event_count, count(DISTINCT ride_id) AS distinct_rides,
    count(DISTINCT taxi_id) AS distinct_taxis,
    coalesce(sum(passenger_count) FILTER (is_start), 0)::BIGINT AS passengers_picked_up
FROM located_events
WHERE terminal IS NOT NULL
GROUP BY terminal, hour_end_ms
