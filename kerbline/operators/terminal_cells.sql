-- The grid cells of the airport's six terminals.
SELECT * FROM (VALUES
    ('TERMINAL_1', 71436), ('TERMINAL_2', 71688), ('TERMINAL_3', 71191),
    ('TERMINAL_4', 70945), ('TERMINAL_5', 70190), ('TERMINAL_6', 70686)
) AS listed(terminal, cell_id)
