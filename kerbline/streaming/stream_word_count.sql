-- Occurrences of each word in the text lines.
SELECT word, count(*) AS word_count FROM line_words GROUP BY ALL
