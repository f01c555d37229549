-- The least id that each document reaches by links of Jaccard similarity 0.8 or more.
WITH RECURSIVE
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingle_sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS origin_id FROM documents
    UNION
    SELECT other_id, origin_id FROM reached JOIN links USING (doc_id))
SELECT doc_id, len(any_value(shingles)) AS n_shingles, min(origin_id) AS component_id
FROM shingle_sets JOIN reached USING (doc_id)
GROUP BY doc_id
