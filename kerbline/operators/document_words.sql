-- Every word of every document. Full lower-casing makes U+0130 an i and a combining dot.
SELECT source,
    unnest(regexp_extract_all(lower(replace(text, chr(304), 'i' || chr(775))), '[a-z0-9_]+'))
        AS word
FROM documents
