-- The first entry of the place list for each cell.
SELECT grid_cell AS cell_id, entry_id, site, place FROM place_cells
QUALIFY row_number() OVER (PARTITION BY grid_cell ORDER BY entry_id) = 1
