-- The daily statement summary, taken over the whole history at once.
SELECT db_id, dbid, begin_interval_time::DATE AS activity_date, sql_id, count(*) AS source_rows,
       coalesce(sum(executions_delta), 0)::BIGINT AS executions,
       coalesce(sum(rows_processed_delta), 0)::BIGINT AS rows_processed,
       coalesce(sum(elapsed_time_delta), 0)::BIGINT AS elapsed_us,
       coalesce(sum(buffer_gets_delta), 0)::BIGINT AS buffer_gets, max(shipped_at) AS last_shipped_at
FROM {{distinct_sqlstats}} JOIN {{distinct_snapshots}} USING (db_id, dbid, instance_number, snap_id)
GROUP BY ALL
