-- Both periods' totals per container and statement. The statement that uses this one defines `periods`.
SELECT db_id, dbid, con_name, sql_id,
       coalesce(sum(executions_delta) FILTER (side = 1), 0)::BIGINT AS executions_1,
       coalesce(sum(executions_delta) FILTER (side = 2), 0)::BIGINT AS executions_2,
       coalesce(sum(elapsed_time_delta) FILTER (side = 1), 0)::BIGINT AS elapsed_us_1,
       coalesce(sum(elapsed_time_delta) FILTER (side = 2), 0)::BIGINT AS elapsed_us_2,
       coalesce(sum(buffer_gets_delta) FILTER (side = 1), 0)::BIGINT AS buffer_gets_1,
       coalesce(sum(buffer_gets_delta) FILTER (side = 2), 0)::BIGINT AS buffer_gets_2,
       100 * ((elapsed_us_2 - elapsed_us_1) / nullif(elapsed_us_1, 0)) AS elapsed_change_pct, labels
FROM {{reported_containers}}
JOIN (SELECT db_id, dbid, list(strftime(begin_time, '%y%m%d_%H_') || strftime(end_time, '%H') ORDER BY side) AS labels
      FROM periods GROUP BY db_id, dbid HAVING count(*) = 2) USING (db_id, dbid)
JOIN periods USING (db_id, dbid)
JOIN {{distinct_sqlstats}} USING (db_id, dbid)
WHERE snap_id > begin_snap AND snap_id <= end_snap AND (chosen IS NULL OR list_contains(chosen, instance_number))
GROUP BY db_id, dbid, con_name, sql_id, labels
