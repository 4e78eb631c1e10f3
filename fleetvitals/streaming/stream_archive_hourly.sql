-- Number and volume of logs per thread and hour.
SELECT db_id, thread_no, date_trunc('hour', first_time) AS hour_start, count(*) AS switches,
       sum(bytes)::BIGINT AS redo_bytes
FROM (SELECT db_id, thread_no, sequence_no, first_time, coalesce(max(log_bytes), 0) AS bytes
      FROM archived_logs WHERE first_time IS NOT NULL GROUP BY ALL)
GROUP BY ALL
