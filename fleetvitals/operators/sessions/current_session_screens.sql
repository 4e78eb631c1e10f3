-- One line per session of each database's newest poll, with what the session screens say about it.
WITH polled AS (
    FROM {{distinct_samples}} WHERE sample_ts <= TIMESTAMP '2025-03-11 12:00'
    QUALIFY sample_ts = max(sample_ts) OVER (PARTITION BY db_id)
), awaited AS (
    SELECT db_id, coalesce(blocking_instance, inst_id) AS inst_id, blocking_session AS sid, count(*) AS waiters
    FROM polled GROUP BY ALL
), working AS (SELECT db_id, sample_ts, inst_id, sid, true AS listed FROM {{active_sessions}}),
cpu AS (SELECT db_id, sample_ts, inst_id, sid, min(cpu_rank) AS cpu_rank FROM {{top_cpu_sessions}} GROUP BY ALL),
slow AS (SELECT db_id, sample_ts, inst_id, sid, min(list_rank) AS elapsed_rank FROM {{high_elapsed_sql}} GROUP BY ALL),
sorts AS (SELECT db_id, sample_ts, inst_id, sid, sum(temp_mb) AS temp_mb FROM {{temp_sessions}} GROUP BY ALL),
undo AS (SELECT db_id, sample_ts, inst_id, sid, sum(used_urec) AS records FROM {{undo_sessions}} GROUP BY ALL),
roles AS (
    SELECT db_id, sample_ts, inst_id, sid, if(bool_or(px_role = 'QC'), 'QC', '(Slave)') AS px_role
    FROM {{parallel_sessions}} GROUP BY ALL
)
SELECT db_id, inst_id, sid, serial_no, sample_ts, epoch(TIMESTAMP '2025-03-11 12:00' - sample_ts) AS age_s,
       con_name, username, status, sql_id, event, seconds_in_wait, blocking_instance, blocking_session,
       coalesce(waiters, 0) AS waiters, listed IS NOT NULL AS is_working, cpu_rank, elapsed_rank, temp_mb,
       records::BIGINT AS undo_records, px_role
FROM polled
LEFT JOIN awaited USING (db_id, inst_id, sid)
LEFT JOIN working USING (db_id, sample_ts, inst_id, sid)
LEFT JOIN cpu USING (db_id, sample_ts, inst_id, sid)
LEFT JOIN slow USING (db_id, sample_ts, inst_id, sid)
LEFT JOIN sorts USING (db_id, sample_ts, inst_id, sid)
LEFT JOIN undo USING (db_id, sample_ts, inst_id, sid)
LEFT JOIN roles USING (db_id, sample_ts, inst_id, sid)
