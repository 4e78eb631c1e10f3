-- Cached statements that differ only in literals.
WITH patterns AS (
    SELECT *, regexp_replace(sql_fulltext, '(''[^'']*'')+', '?', 'g') AS no_strings,
           regexp_replace(no_strings, '(^|[^A-Za-z0-9_$#:])[0-9]+', '\1?', 'g') AS no_numbers,
           translate(trim(regexp_replace(no_numbers, '[ \t\r\n]+', ' ', 'g'), ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS sql_pattern
    FROM sql_cursors WHERE plan_source = 'CURSOR' AND sql_fulltext IS NOT NULL
)
SELECT db_id, con_name, sql_pattern, count(DISTINCT sql_id) AS statements, count(*) AS cursors,
       coalesce(sum(executions), 0)::BIGINT AS executions, coalesce(sum(elapsed_time), 0)::BIGINT AS elapsed_us
FROM patterns
GROUP BY 1, 2, 3
HAVING statements >= 2
