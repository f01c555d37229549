-- Words with at least 20 occurrences in a closed sliding quarter hour.
WITH windowed AS (
    SELECT word, (floor(epoch_us(arrival_time) / 300000000)::BIGINT + unnest([1, 2, 3])) * 300000
        AS window_end_ms
    FROM line_words
)
SELECT word, window_end_ms, count(*) AS word_count
FROM windowed
WHERE window_end_ms <= (SELECT max(epoch_us(arrival_time) // 1000) FROM text_lines)
GROUP BY ALL
HAVING count(*) >= 20
