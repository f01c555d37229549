-- Rides within, out of and into each area per local day.
WITH rides AS (
    SELECT timezone('America/New_York', event_time)::DATE AS local_date,
        start_lon::DOUBLE AS x0, start_lat::DOUBLE AS y0,
        end_lon::DOUBLE AS x1, end_lat::DOUBLE AS y1
    FROM ride_events
    WHERE is_start AND event_time IS NOT NULL
), matched AS (
    SELECT area_id, area_name, local_date,
        (x0 BETWEEN west AND east AND y0 BETWEEN south AND north) IS TRUE AS starts_inside,
        (x1 BETWEEN west AND east AND y1 BETWEEN south AND north) IS TRUE AS ends_inside
    FROM rides JOIN service_areas ON (x0 BETWEEN west AND east AND y0 BETWEEN south AND north)
        OR (x1 BETWEEN west AND east AND y1 BETWEEN south AND north)
    WHERE NOT (isnan(west) OR isnan(east) OR isnan(south) OR isnan(north))
)
SELECT area_id, area_name, local_date,
    count(*) FILTER (starts_inside AND ends_inside) AS within_rides,
    count(*) FILTER (starts_inside AND NOT ends_inside) AS leaving_rides,
    count(*) FILTER (ends_inside AND NOT starts_inside) AS entering_rides
FROM matched
GROUP BY ALL
