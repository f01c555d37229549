-- Lines per file and outcome.
SELECT file_name, outcome, count(*) AS line_count, min(line_id) AS first_line_id
FROM checked_lines
GROUP BY ALL
