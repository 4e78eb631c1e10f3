-- Totals per container, instance, statement and plan over each span of snapshots from the working day's start.
SELECT db_id, dbid, con_name, instance_number, sql_id, plan_hash_value, begin_snap, end_snap,
       coalesce(sum(executions_delta), 0)::BIGINT AS executions,
       coalesce(sum(rows_processed_delta), 0)::BIGINT AS rows_processed,
       coalesce(sum(elapsed_time_delta), 0)::BIGINT AS elapsed_us,
       coalesce(sum(buffer_gets_delta), 0)::BIGINT AS buffer_gets, db_unique_name, label, span
FROM {{reported_containers}}
JOIN {{hourly_ranges}} USING (db_id, dbid)
JOIN {{distinct_sqlstats}} USING (db_id, dbid)
WHERE requested_at = '2025-03-10 08:00:00' AND outcome = 'ok' AND snap_id > begin_snap AND snap_id <= end_snap
GROUP BY ALL
