-- The session at the end of every waiter's chain.
SELECT w.db_id, w.sample_ts, node[1]::INT AS inst_id, node[2] AS sid,
       CASE WHEN loops THEN 'cycle' WHEN r.sid IS NULL THEN 'unseen' ELSE 'root' END AS outcome,
       CASE WHEN NOT loops THEN target[1]::INT END AS root_inst_id,
       CASE WHEN NOT loops THEN target[2] END AS root_sid,
       CASE WHEN NOT loops THEN len(path)::INT END AS depth,
       CASE WHEN NOT loops THEN r.username END AS root_username,
       CASE WHEN NOT loops THEN r.status END AS root_status
FROM {{wait_paths}} w
LEFT JOIN {{distinct_samples}} r
       ON r.db_id = w.db_id AND r.sample_ts = w.sample_ts AND r.inst_id = target[1] AND r.sid = target[2]
