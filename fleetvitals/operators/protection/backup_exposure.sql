-- Each database's last good backup, and the failures and redo since.
WITH jobs AS (
    SELECT * FROM {{current_backup_jobs}} WHERE input_type IN ('DB FULL', 'DB INCR')
), logs AS (
    SELECT db_id, max(completion_time) AS completed, max(log_bytes) AS bytes
    FROM archived_logs WHERE dest_id = 1 GROUP BY db_id, thread_no, sequence_no
), good AS (
    SELECT db_id, max(end_time) FILTER (status IN ('COMPLETED', 'COMPLETED WITH WARNINGS')) AS last_good_end,
           coalesce(last_good_end, '-infinity') AS since
    FROM (SELECT DISTINCT db_id FROM database_polls) LEFT JOIN jobs USING (db_id) GROUP BY db_id
)
SELECT db_id, last_good_end,
       date_diff('microsecond', last_good_end, TIMESTAMP '2025-03-11 12:00:00') / 3600e6 AS age_hours,
       (SELECT count(*) FROM jobs WHERE db_id = g.db_id AND status = 'FAILED' AND start_time > since) AS failed_since,
       (SELECT count(*) FROM logs WHERE db_id = g.db_id AND completed > since) AS logs_since,
       (SELECT coalesce(sum(bytes), 0) / 1048576 FROM logs WHERE db_id = g.db_id AND completed > since) AS redo_mb_since
FROM good g
