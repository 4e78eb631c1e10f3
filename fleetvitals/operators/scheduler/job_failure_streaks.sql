-- Each unbroken series of failures of a job.
WITH placed AS (
    SELECT *, row_number() OVER job AS place,
           row_number() OVER (PARTITION BY db_id, con_name, owner, job_name, status ORDER BY log_date, log_id) AS nth,
           min(CASE WHEN status = 'SUCCEEDED' THEN log_date END)
               OVER (job ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_success
    FROM {{distinct_runs}}
    WINDOW job AS (PARTITION BY db_id, con_name, owner, job_name ORDER BY log_date, log_id)
)
SELECT db_id, con_name, first(log_id ORDER BY place) AS first_log_id, owner, job_name,
       min(log_date) AS first_failed_at, max(log_date) AS last_failed_at, count(*) AS failures,
       last(error_no ORDER BY place) AS last_error_no, last(next_success ORDER BY place) AS recovered_at
FROM placed WHERE status = 'FAILED'
GROUP BY db_id, con_name, owner, job_name, place - nth
