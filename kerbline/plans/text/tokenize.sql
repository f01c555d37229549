-- Each line's words with their positions.
SELECT line_id, word_index, word FROM line_words
