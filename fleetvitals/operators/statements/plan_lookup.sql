-- Each statement's distinct plan lines, from the cache or else from history.
WITH used AS (
    SELECT * FROM sql_cursors
    QUALIFY plan_source = CASE WHEN bool_or(plan_source = 'CURSOR') OVER (PARTITION BY db_id, con_name, sql_id)
                               THEN 'CURSOR' ELSE 'HISTORY' END
)
SELECT DISTINCT *
FROM (SELECT db_id, con_name, sql_id, plan_source, plan_hash_value, unnest(plan_lines, recursive := true) FROM used)
