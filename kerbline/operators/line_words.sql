-- Every word of every text line. Full lower-casing makes U+0130 an i and a combining dot.
WITH split AS (
    SELECT *, regexp_extract_all(lower(replace(value, chr(304), 'i' || chr(775))), '[a-z0-9_]+')
        AS words
    FROM text_lines
)
SELECT line_id, channel, arrival_time,
    unnest(range(len(words)))::INT AS word_index, unnest(words) AS word
FROM split
