-- Hourly totals of the logs collected within six hours, for the hours that ended six hours before the final clock.
WITH logs AS (
    SELECT db_id, thread_no, sequence_no, first_time, max(coalesce(log_bytes, 0)) AS bytes
    FROM archived_logs WHERE collected_at BETWEEN first_time AND first_time + INTERVAL 6 HOUR GROUP BY ALL
)
SELECT db_id, thread_no, date_trunc('hour', first_time) AS hour_start, count(*) AS switches,
       sum(bytes)::BIGINT AS redo_bytes
FROM logs WHERE (SELECT max(first_time) FROM logs) >= hour_start + INTERVAL 7 HOUR
GROUP BY ALL
