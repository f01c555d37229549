-- Cell-hours with at least 20 events and three times the mean of the other dates.
WITH counts AS (
    SELECT cell_id, timezone('America/New_York', event_time)::DATE AS local_date,
        hour(timezone('America/New_York', event_time))::INT AS local_hour, count(*) AS ride_count
    FROM located_events
    WHERE cell_id IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, sum(ride_count) OVER (PARTITION BY cell_id, local_hour) - ride_count AS other_events,
        (SELECT count(DISTINCT local_date) - 1 FROM counts) AS other_dates
    FROM counts
)
SELECT cell_id, local_date, local_hour, ride_count, other_events / other_dates AS usual_count
FROM compared
WHERE other_dates > 0 AND ride_count >= 20 AND ride_count * other_dates >= 3 * other_events
