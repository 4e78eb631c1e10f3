-- The working user sessions of every poll.
SELECT db_id, sample_ts, inst_id, sid, serial_no, con_name, left(username, 15) AS username, sql_id, event, logon_time,
       CASE WHEN program IS NOT NULL OR module IS NOT NULL THEN left(concat(program, module), 35) END AS program,
       left(machine, 25) AS machine, left(osuser, 10) AS osuser, blocking_instance, blocking_session,
       round(last_call_et / 60, 2) AS last_call_min
FROM {{active_samples}}
WHERE username IS NOT NULL
