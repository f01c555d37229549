-- The twenty most frequent words of each source.
SELECT source,
    row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, word)::INT AS word_rank,
    word, count(*) AS word_count, count(*) / sum(count(*)) OVER (PARTITION BY source) AS word_share
FROM document_words
GROUP BY source, word
QUALIFY word_rank <= 20
