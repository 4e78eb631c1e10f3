-- The sessions of every poll that wait for another session.
SELECT db_id, sample_ts, inst_id, sid, serial_no, con_name, username, blocking_instance, blocking_session,
       seconds_in_wait, status, module, logon_time
FROM {{distinct_samples}}
WHERE blocking_session IS NOT NULL
