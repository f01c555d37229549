-- Words, different words and new words per hour.
WITH firsts AS (
    SELECT word, min(window_end_ms) AS first_end_ms FROM hourly_word_counts GROUP BY ALL
)
SELECT window_end_ms, sum(occurrences)::BIGINT AS word_count, count(*) AS distinct_words,
    count(*) FILTER (window_end_ms = first_end_ms) AS new_words,
    sum(new_words) OVER (ORDER BY window_end_ms)::BIGINT AS vocabulary_size
FROM hourly_word_counts JOIN firsts USING (word)
GROUP BY window_end_ms
