-- Every thread's lag after all records.
SELECT * FROM {{thread_progress}}
JOIN (SELECT db_id, thread_no, max(collected_at) AS last_collected_at FROM archived_logs GROUP BY ALL)
     USING (db_id, thread_no)
