-- Popular rows and cells for each window length, threshold and kind of event.
WITH lengths AS (
    SELECT *, unnest([5, 15, 30, 60]) AS window_minutes
    FROM located_events
    WHERE start_cell IS NOT NULL AND end_cell IS NOT NULL
), windowed AS (
    SELECT *, floor(event_ms / 300000) + unnest(range(window_minutes // 5)) AS mark FROM lengths
), counts AS (
    SELECT window_minutes, is_start, cell_id, mark, count(*) AS events FROM windowed GROUP BY ALL
), choices AS (
    SELECT *, unnest([true, false]) AS is_start
    FROM (SELECT *, unnest([5, 10, 20, 50, 100]) AS threshold
        FROM (SELECT unnest([5, 15, 30, 60]) AS window_minutes))
)
SELECT choices.*, count(cell_id) AS popular_rows, count(DISTINCT cell_id) AS popular_cells
FROM choices LEFT JOIN counts ON choices.window_minutes = counts.window_minutes
    AND choices.is_start = counts.is_start AND events >= threshold
GROUP BY ALL
