-- How far the standby lags behind each instance.
WITH instances AS (
    SELECT DISTINCT db_id, db_name, inst_id, thread_no, host_name
    FROM (SELECT db_id, db_name, unnest(instances, recursive := true) FROM {{latest_polls}})
), applied AS (
    SELECT db_id, max(completion_time) FILTER (dest_id = 2 AND applied = 'YES') AS applied_time
    FROM archived_logs GROUP BY db_id
)
SELECT db_id, inst_id, thread_no, upper(split_part(host_name, '.', 1)) AS short_host, db_name,
       log_archived, log_applied, log_gap, applied_time
FROM instances JOIN {{thread_progress}} USING (db_id, thread_no) JOIN applied USING (db_id)
