-- uses: document_words
-- The smallest id that each document reaches by links of Jaccard index 0.85 on 4-word shingles.
WITH RECURSIVE placed AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place,
           translate(unnest(words), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
    FROM (SELECT DISTINCT doc_id, words FROM document_words)
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(n_words - 3, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id,
       (SELECT count(*) FROM shingles WHERE doc_id = documents.doc_id) AS n_shingles,
       (SELECT min(other) FROM reached WHERE doc_id = documents.doc_id) AS component_id
FROM documents
