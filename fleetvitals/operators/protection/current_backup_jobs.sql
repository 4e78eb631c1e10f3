-- The newest version of each backup job.
SELECT * FROM backup_jobs
QUALIFY row_number() OVER (PARTITION BY db_id, session_recid, session_stamp ORDER BY collected_at DESC) = 1
