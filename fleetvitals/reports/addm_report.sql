-- The stored advisor reports at the start of the working day.
WITH subjects AS (
    SELECT db_id, inst_id FROM {{database_overview}} UNION SELECT db_id, NULL FROM database_polls
), wanted AS (
    SELECT db_id, dbid, con_name, 'ADDM:' || concat_ws('_', dbid, inst_id, snap_id) AS task_name, inst_id, snap_id,
           format('addm_{}_{}_{}_{}.txt', con_name, coalesce(inst_id::VARCHAR, 'ALL_INST'),
                  strftime(begin_interval_time, '%Y%m%d_%H%M'), strftime(end_interval_time, '%H%M')) AS file_name
    FROM {{reported_containers}}
    JOIN {{hourly_begin_snapshots}} USING (db_id, dbid)
    JOIN {{first_instance_snapshots}} USING (db_id, dbid)
    JOIN subjects USING (db_id)
    WHERE requested_at = '2025-03-10 08:00:00' AND snap_id = begin_snap
), stored AS (
    SELECT db_id, task_name, max(report) AS report
    FROM (SELECT db_id, unnest(advisor_tasks, recursive := true) FROM awr_snapshots) GROUP BY db_id, task_name
)
SELECT * FROM wanted JOIN stored USING (db_id, task_name) WHERE report IS NOT NULL
