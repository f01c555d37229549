-- Valid lines per file, by how they compare with the feed's latest version of their event.
WITH feed AS (
    SELECT * FROM located_events
    QUALIFY row_number() OVER (
        PARTITION BY ride_id, is_start
        ORDER BY arrival_time DESC, event_time DESC, start_lon DESC NULLS LAST,
            start_lat DESC NULLS LAST, end_lon DESC NULLS LAST, end_lat DESC NULLS LAST) = 1
), compared AS (
    SELECT file_name, f.event_ms AS filed_ms, feed.event_ms AS sent_ms,
        [f.start_lon, f.start_lat, f.end_lon, f.end_lat]::DOUBLE[] AS filed,
        [nullif(c, 'NaN') FOR c IN [feed.start_lon, feed.start_lat, feed.end_lon, feed.end_lat]]
            AS sent
    FROM file_events f LEFT JOIN feed USING (ride_id, is_start)
)
SELECT file_name,
    CASE WHEN sent_ms IS NULL THEN 'new'
        WHEN filed_ms // 1000 <> sent_ms // 1000 THEN 'retimed'
        WHEN list_bool_or([abs(filed[i] - sent[i]) > 1e-4 OR (filed[i] IS NULL) <> (sent[i] IS NULL)
            FOR i IN [1, 2, 3, 4]]) THEN 'moved'
        ELSE 'confirmed' END AS verdict,
    count(*) AS line_count
FROM compared
GROUP BY ALL
