-- The last sample of every session.
SELECT db_id, inst_id, sid, serial_no, min(sample_ts) OVER w AS first_seen, sample_ts AS last_seen, con_name, username,
       status, event, sql_id, blocking_session,
       sample_ts = max(sample_ts) OVER (PARTITION BY db_id, inst_id) AS is_current
FROM {{distinct_samples}}
WINDOW w AS (PARTITION BY db_id, inst_id, sid, serial_no)
QUALIFY sample_ts = max(sample_ts) OVER w
