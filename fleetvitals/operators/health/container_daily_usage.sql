-- What each container used of its database per day.
WITH names AS (
    SELECT db_id, dbid AS con_dbid, min(name) AS con_name
    FROM (SELECT db_id, unnest(containers, recursive := true) FROM database_polls) GROUP BY ALL
), used AS (
    SELECT db_id, begin_interval_time::DATE AS usage_date, con_name, elapsed_time_delta, buffer_gets_delta
    FROM {{distinct_sqlstats}}
    JOIN {{root_histories}} USING (db_id, dbid)
    JOIN {{distinct_snapshots}} USING (db_id, dbid, instance_number, snap_id)
    LEFT JOIN names USING (db_id, con_dbid)
    UNION ALL BY NAME
    SELECT db_id, sample_ts::DATE AS usage_date, con_name, sid FROM {{active_samples}}
    UNION ALL BY NAME
    SELECT db_id, log_date::DATE AS usage_date, con_name, run_s FROM {{distinct_runs}}
    UNION ALL BY NAME
    SELECT db_id, polled_at::DATE AS usage_date, con_name,
           coalesce(list_sum([file.bytes FOR file IN list_concat(data_files, temp_files)]), 0) AS bytes
    FROM {{distinct_tablespaces}}
    QUALIFY polled_at = max(polled_at) OVER (PARTITION BY db_id, polled_at::DATE)
), totals AS (
    SELECT db_id, usage_date, con_name, coalesce(sum(elapsed_time_delta), 0)::BIGINT AS elapsed_us,
           coalesce(sum(buffer_gets_delta), 0)::BIGINT AS buffer_gets, count(sid) AS active_samples,
           coalesce(sum(run_s), 0)::BIGINT AS job_run_s, sum(bytes) / 1048576 AS allocated_mb
    FROM used GROUP BY ALL
)
SELECT *, 100 * elapsed_us::DOUBLE / nullif(sum(elapsed_us) OVER (PARTITION BY db_id, usage_date), 0) AS elapsed_pct
FROM totals
