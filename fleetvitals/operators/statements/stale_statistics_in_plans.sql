-- Tables with stale or missing statistics that cached plans use.
WITH stale AS (
    SELECT DISTINCT db_id, con_name, owner, object_name FROM schema_objects
    WHERE object_type = 'TABLE' AND (stale_stats = 'YES' OR last_analyzed IS NULL)
), uses AS (
    SELECT db_id, con_name, object_owner AS owner, object_name, inst_id, sql_id, child_number, plan_hash_value,
           elapsed_time, bool_or(operation = 'TABLE ACCESS FULL') AS scans
    FROM (SELECT *, unnest(plan_lines, recursive := true) FROM sql_cursors WHERE plan_source = 'CURSOR')
    GROUP BY ALL
)
SELECT db_id, con_name, owner, object_name, count(*) AS cursors, count(DISTINCT sql_id) AS statements,
       coalesce(sum(elapsed_time), 0)::BIGINT AS elapsed_us, count(*) FILTER (scans) AS full_scan_cursors
FROM stale JOIN uses USING (db_id, con_name, owner, object_name)
GROUP BY ALL
