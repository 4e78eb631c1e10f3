-- The last log archived and the last applied on each thread.
SELECT db_id, thread_no, max(sequence_no) FILTER (dest_id = 1 AND archived = 'YES') AS log_archived,
       max(sequence_no) FILTER (dest_id = 2 AND applied = 'YES') AS log_applied, log_archived - log_applied AS log_gap
FROM archived_logs
GROUP BY db_id, thread_no
