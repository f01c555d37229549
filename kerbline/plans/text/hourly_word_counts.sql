-- Occurrences of each word per hour of arrival.
SELECT (floor(epoch_us(arrival_time) / 3600000000)::BIGINT + 1) * 3600000 AS window_end_ms, word,
    count(*) AS occurrences
FROM line_words
GROUP BY ALL
