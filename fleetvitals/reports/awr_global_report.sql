-- The rows of the workload reports over all instances.
WITH statements AS (
    SELECT db_id, dbid, con_name, sql_id, begin_snap, end_snap, count(DISTINCT instance_number) AS instance_count,
           count(DISTINCT plan_hash_value) AS plan_count, sum(executions)::BIGINT AS executions,
           sum(rows_processed)::BIGINT AS rows_processed, sum(elapsed_us)::BIGINT AS elapsed_us,
           sum(buffer_gets)::BIGINT AS buffer_gets, db_unique_name, label
    FROM {{working_day_plans}} WHERE span = 8 GROUP BY ALL
)
SELECT * EXCLUDE (db_unique_name, label),
       100 * (elapsed_us / nullif(sum(elapsed_us) OVER (PARTITION BY db_id, dbid, con_name), 0)) AS pct_elapsed,
       format('awr_global_rac_{}_{}_{}.html', db_unique_name, con_name, label) AS file_name
FROM statements
