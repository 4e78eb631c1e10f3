-- Every document's links by the Jaccard similarity of five-word shingles, and the least id that they lead to.
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
           unnest([words[first:first + 4] FOR first IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM (SELECT doc_id, regexp_extract_all(lower(text), '[^ \t-\r]+') AS words FROM documents)
    WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 9 * count(*) >= 4 * (a.size + b.size)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links,
       min(other) AS class_id, doc_id = class_id AS kept
FROM reached GROUP BY doc_id
