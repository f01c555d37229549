-- Each event with the first listed place of its cell.
SELECT ride_id, is_start, event_ms, cell_id,
    coalesce(site, 'NOT_A_PLACE') AS site, coalesce(place, 'NOT_A_PLACE') AS place
FROM located_events LEFT JOIN first_entries USING (cell_id)
