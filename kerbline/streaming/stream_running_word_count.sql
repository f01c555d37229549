-- The numbers from 1 to each word's total.
SELECT word, row_number() OVER (PARTITION BY word) AS word_count FROM line_words
