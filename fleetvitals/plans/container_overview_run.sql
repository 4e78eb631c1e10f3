-- The number of records in each section of the container overview.
WITH records (section, db_id, con_name) AS (
    SELECT 'container_status', db_id, con_name FROM {{container_status}} WHERE con_name <> 'CDB$ROOT'
    UNION ALL
    SELECT 'tablespace_utilization', db_id, con_name FROM {{tablespace_utilization}} WHERE con_name <> 'CDB$ROOT'
    UNION ALL
    SELECT 'scheduler_job_status', db_id, con_name FROM {{scheduler_job_status}} WHERE con_name <> 'CDB$ROOT'
    UNION ALL
    SELECT 'failed_job_runs', db_id, con_name FROM {{failed_job_runs}} WHERE con_name <> 'CDB$ROOT'
    UNION ALL
    SELECT 'active_sessions', db_id, con_name FROM {{active_sessions}} WHERE con_name <> 'CDB$ROOT'
    UNION ALL
    SELECT 'wait_state', db_id, con_name FROM {{wait_state}} WHERE con_name <> 'CDB$ROOT'
    UNION ALL
    SELECT 'invalid_object_counts', db_id, con_name FROM {{invalid_object_counts}} WHERE con_name <> 'CDB$ROOT'
    UNION ALL
    SELECT 'invalid_object_details', db_id, con_name FROM {{invalid_object_details}} WHERE con_name <> 'CDB$ROOT'
)
SELECT section, db_id, con_name, count(*) AS row_count FROM records GROUP BY ALL
