-- Every sample with each distinct size of its open transactions.
SELECT DISTINCT db_id, sample_ts, inst_id, sid, used_urec, used_ublk, serial_no, username, status, sql_id
FROM {{undo_sessions}}
