-- The least instance in each job's output.
SELECT db_id, session_recid, session_stamp, list_min([l.inst_id FOR l IN output_lines]) AS output_instance
FROM {{current_backup_jobs}}
