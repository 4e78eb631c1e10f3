-- The warning signs of every polled database.
WITH card AS (
    SELECT db_id, db_unique_name,
           (SELECT count(*) FROM {{invalid_object_details}} WHERE db_id = p.db_id) AS invalid_objects,
           (SELECT count(*) FROM {{failed_job_runs}} WHERE db_id = p.db_id) AS failed_runs,
           (SELECT count(*) FROM {{current_backup_jobs}}
            WHERE db_id = p.db_id AND status = 'FAILED' AND start_time > '2025-03-04') AS failed_backups,
           (SELECT count(*) FROM {{blocking_sessions}} WHERE db_id = p.db_id) AS blocked_samples,
           (SELECT max(log_gap) FROM {{thread_progress}} WHERE db_id = p.db_id) AS max_log_gap
    FROM {{latest_polls}} p
)
SELECT *, len([n FOR n IN [invalid_objects, failed_runs, failed_backups, blocked_samples, max_log_gap] IF n > 0])::INT
              AS warning_count
FROM card
