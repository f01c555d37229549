-- Each document's different runs of five words, or all its words as one if they are fewer.
SELECT doc_id,
       list_distinct([array_to_string(words[i : i + 4], ' ')
                      FOR i IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))])
           AS shingles
FROM (SELECT doc_id,
             regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                          'abcdefghijklmnopqrstuvwxyz'),
                                '[^\x20\x09-\x0D]+') AS words
      FROM documents)
