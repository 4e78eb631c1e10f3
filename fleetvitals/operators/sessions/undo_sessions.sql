-- Sessions with an open transaction.
SELECT db_id, sample_ts, inst_id, s.sid, s.serial_no, con_name, username, program, status, sql_id,
       used_urec, used_ublk, logon_time
FROM {{distinct_samples}} s
JOIN {{distinct_resources}} r USING (db_id, sample_ts, inst_id)
WHERE view_name = 'transaction' AND addr = saddr
