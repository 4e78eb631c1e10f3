-- The 15 active user sessions with the most CPU time per poll, container and instance.
SELECT s.db_id, s.sample_ts, s.con_name, s.inst_id,
       row_number() OVER (PARTITION BY s.db_id, s.sample_ts, s.con_name, s.inst_id
                          ORDER BY c.stat_value DESC, s.sid, c.statistic_no, p.spid NULLS LAST)::INT AS cpu_rank,
       s.sid, s.serial_no, p.spid, c.statistic_no, s.sql_id, s.username, left(s.program, 35) AS program,
       left(s.module, 25) AS module, s.osuser, left(s.machine, 25) AS machine, c.stat_value / 100 AS cpu_s,
       round(s.last_call_et / 60, 2) AS active_min, s.logon_time
FROM {{distinct_samples}} s
JOIN {{distinct_resources}} c USING (db_id, sample_ts, inst_id, sid)
JOIN {{distinct_resources}} p USING (db_id, sample_ts, inst_id)
WHERE s.status = 'ACTIVE' AND s.username <> 'SYS' AND c.view_name = 'sesstat' AND c.stat_value > 0
  AND p.view_name = 'process' AND p.addr = s.paddr
  AND EXISTS (FROM {{statistic_names}} n
              WHERE n.db_id = s.db_id AND n.statistic_no = c.statistic_no
                AND contains(n.name, 'CPU used by this session'))
QUALIFY cpu_rank <= 15
