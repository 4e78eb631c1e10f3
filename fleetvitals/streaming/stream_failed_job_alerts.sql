-- One alert per failed run.
WITH next_runs AS (
    SELECT db_id, con_name, owner, job_name, max(next_run_date) AS next_run_date
    FROM (SELECT db_id, unnest(scheduler_jobs, recursive := true) FROM {{latest_polls}}) GROUP BY 1, 2, 3, 4
)
SELECT db_id, con_name, log_id, db_unique_name, owner, job_name, log_date, error_no,
       regexp_split_to_array(additional_info, '[\r\n]')[1] AS first_error_line, next_run_date
FROM {{distinct_runs}}
LEFT JOIN {{latest_polls}} USING (db_id)
LEFT JOIN next_runs USING (db_id, con_name, owner, job_name)
WHERE status = 'FAILED'
