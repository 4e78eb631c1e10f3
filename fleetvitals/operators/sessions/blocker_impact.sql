-- Per session that blocks others directly: whom, how often and with how much open work.
SELECT b.db_id, b.inst_id, b.sid, b.serial_no, count(DISTINCT b.sample_ts) AS polls,
       min(b.sample_ts) AS first_seen, max(b.sample_ts) AS last_seen,
       count(DISTINCT b.sample_ts) FILTER (b.status = 'INACTIVE') AS idle_polls,
       count(DISTINCT (w.sample_ts, w.inst_id, w.sid)) AS waiter_samples,
       count(DISTINCT (w.inst_id, w.sid, w.serial_no)) AS waiter_sessions,
       max(w.seconds_in_wait) AS max_wait_s, max(t.used_urec) AS max_undo_records
FROM {{distinct_samples}} w
JOIN {{distinct_samples}} b
  ON b.db_id = w.db_id AND b.sample_ts = w.sample_ts AND b.sid = w.blocking_session
 AND b.inst_id = coalesce(w.blocking_instance, w.inst_id)
LEFT JOIN session_resources t
       ON t.view_name = 'transaction' AND t.db_id = b.db_id AND t.sample_ts = b.sample_ts
      AND t.inst_id = b.inst_id AND t.addr = b.saddr
GROUP BY 1, 2, 3, 4
