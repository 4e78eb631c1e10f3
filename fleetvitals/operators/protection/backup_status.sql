-- Backups other than those of archived logs since midnight seven days ago.
SELECT db_id, session_recid, session_stamp, input_type, dayname(start_time) AS weekday, start_time, end_time,
       time_taken_display, status, output_bytes / 1048576 AS output_mb
FROM {{current_backup_jobs}}
WHERE start_time > '2025-03-04' AND input_type <> 'ARCHIVELOG'
