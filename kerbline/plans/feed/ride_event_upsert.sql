-- The winning version of each event among the files and the feed.
WITH versions AS (
    SELECT *, 'file' AS origin FROM file_events
    UNION ALL BY NAME
    SELECT *, 'feed' AS origin FROM located_events
)
SELECT ride_id, is_start, event_ms, start_lon, start_lat, end_lon, end_lat, origin
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY ride_id, is_start
    ORDER BY line_id DESC NULLS LAST, arrival_time DESC, event_time DESC, start_lon DESC NULLS LAST,
        start_lat DESC NULLS LAST, end_lon DESC NULLS LAST, end_lat DESC NULLS LAST) = 1
