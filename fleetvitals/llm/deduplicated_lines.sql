-- Every document without the lines whose words have a Jaccard similarity of 0.8 or more to an earlier line's.
WITH lines AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS place,
           list_distinct(regexp_extract_all(lower(line), '[^ \t-\r]+')) AS words
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
          FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents))
), postings AS MATERIALIZED (
    SELECT place, len(words) AS size, unnest(words) AS word FROM lines
), repeats AS (
    SELECT DISTINCT a.place, true AS removed
    FROM postings a JOIN postings b
      ON a.word = b.word AND a.place > b.place AND 5 * a.size >= 4 * b.size AND 5 * b.size >= 4 * a.size
    GROUP BY a.place, b.place, a.size, b.size HAVING 9 * count(*) >= 4 * (a.size + b.size)
)
SELECT doc_id,
       if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (removed IS NULL), ''), NULL)
           AS text,
       count(line) AS n_lines, count(removed) AS n_removed
FROM (SELECT doc_id FROM documents) LEFT JOIN lines USING (doc_id) LEFT JOIN repeats USING (place)
GROUP BY doc_id
