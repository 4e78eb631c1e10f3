-- One current record per backup job.
SELECT db_id, session_recid, session_stamp, collected_at, min(collected_at) OVER job AS first_collected_at,
       input_type, status, start_time, end_time, output_bytes
FROM backup_jobs
WINDOW job AS (PARTITION BY db_id, session_recid, session_stamp)
QUALIFY row_number() OVER (job ORDER BY collected_at DESC) = 1
