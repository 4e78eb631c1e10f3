-- Per poll and container, the first 20 sessions by instance and by time per execution.
WITH commands (command, name) AS (
    VALUES (0, 'No Command'), (1, 'Create Table'), (2, 'Insert'), (3, 'Select'), (6, 'Update'), (7, 'Delete'),
           (9, 'Create Index'), (15, 'Alter Table'), (21, 'Create View'), (23, 'Validate Index'),
           (35, 'Alter Database'), (39, 'Create Tablespace'), (40, 'Alter Tablespace'), (41, 'Drop Tablespace'),
           (53, 'Drop User'), (62, 'Analyze Table'), (63, 'Analyze Index')
), cached AS (
    SELECT *, CASE WHEN executions = 0 THEN 1 ELSE executions END::HUGEINT AS runs,
           sign(elapsed_time) * ((abs(elapsed_time) + 5000) // 10000) / 100 AS elapsed_s,
           sign(elapsed_time) * sign(runs) * ((abs(elapsed_time) + 5000 * abs(runs)) // (10000 * abs(runs))) / 100
               AS elapsed_s_per_exec
    FROM sql_cursors WHERE plan_source = 'CURSOR'
)
SELECT s.db_id, s.sample_ts, s.con_name,
       row_number() OVER (PARTITION BY s.db_id, s.sample_ts, s.con_name
                          ORDER BY s.inst_id, elapsed_s_per_exec DESC NULLS FIRST, s.sid, used_urec NULLS LAST,
                                   plan_hash_value)::INT AS list_rank,
       s.inst_id, s.sid, s.serial_no, status, username, logon_time, s.sql_id, executions,
       last_call_et / 60 AS active_min, used_urec, elapsed_s, elapsed_s_per_exec,
       coalesce(commands.name, concat(s.command, ': Other')) AS command_name, event,
       left(sql_fulltext, 75) AS sql_text
FROM {{distinct_samples}} s
JOIN cached USING (db_id, con_name, inst_id, sql_id)
LEFT JOIN commands USING (command)
LEFT JOIN {{distinct_resources}} t
       ON t.view_name = 'transaction' AND t.db_id = s.db_id AND t.sample_ts = s.sample_ts
      AND t.inst_id = s.inst_id AND t.addr = s.saddr
WHERE child_number = sql_child_number AND username NOT IN ('SYS', 'SYSRAC', 'PUBLIC', 'GGADMIN', 'DBSNMP')
QUALIFY list_rank <= 20
