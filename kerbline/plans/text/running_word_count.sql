-- Each occurrence of a word, numbered in order of arrival.
SELECT line_id, word_index, word,
    row_number() OVER (PARTITION BY word ORDER BY arrival_time, line_id, word_index) AS word_count
FROM line_words
