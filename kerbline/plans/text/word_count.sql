-- Occurrences of each word in the documents.
SELECT word, count(*) AS word_count FROM document_words GROUP BY ALL
