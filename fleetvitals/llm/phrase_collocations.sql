-- Each language's 2,000 best phrases of two to four words that occur 30 times, by the Dice score of their weakest cut.
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(regexp_split_to_array(
                     translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                     '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), counts AS MATERIALIZED (
    SELECT lang, words, count(*) AS f
    FROM (SELECT lang, unnest(list_transform(range(1, len(words) - size + 2), lambda i: words[i:i + size - 1])) AS words
          FROM pieces, range(1, 5) AS sizes(size))
    GROUP BY ALL HAVING f >= 30
), absorbed AS (
    SELECT inside.lang, inside.words
    FROM (SELECT lang, f, words[i:j] AS part FROM counts, range(1, 5) AS firsts(i), range(1, 5) AS lasts(j)
          WHERE i < j AND j <= len(words) AND j - i + 1 < len(words)) AS longer
    JOIN counts AS inside ON inside.lang = longer.lang AND inside.words = longer.part
    WHERE 100 * longer.f::HUGEINT >= 80 * inside.f::HUGEINT
), cuts AS (
    SELECT whole.lang, array_to_string(whole.words, ' ') AS phrase, whole.f AS a, head.f AS l, rest.f AS r,
           (2000000 * whole.f::HUGEINT // (head.f::HUGEINT + rest.f))::BIGINT AS score, whole.cut::INT AS cut
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM counts ANTI JOIN absorbed USING (lang, words)) AS whole
    JOIN counts AS head ON head.lang = whole.lang AND head.words = whole.words[:whole.cut]
    JOIN counts AS rest ON rest.lang = whole.lang AND rest.words = whole.words[whole.cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, whole.cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score, cut
FROM cuts JOIN totals USING (lang)
QUALIFY rank <= 2000
