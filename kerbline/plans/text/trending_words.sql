-- Each hour's five words with the highest lift.
WITH shares AS (
    SELECT *, occurrences / sum(occurrences) OVER (PARTITION BY word) AS of_word,
        sum(occurrences) OVER (PARTITION BY window_end_ms) / sum(occurrences) OVER () AS of_all
    FROM hourly_word_counts
)
SELECT window_end_ms,
    row_number() OVER (
        PARTITION BY window_end_ms ORDER BY of_word DESC, occurrences DESC, word)::INT AS word_rank,
    word, occurrences AS word_count, of_word / of_all AS lift
FROM shares
WHERE occurrences >= 10
QUALIFY word_rank <= 5
