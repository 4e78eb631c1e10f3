-- The error codes in the stacks of failed runs.
WITH stacks AS (
    SELECT *, [code FOR code IN regexp_extract_all(additional_info, 'ORA-[0-9]+') IF length(code) = 9] AS codes
    FROM {{distinct_runs}} WHERE status = 'FAILED'
)
SELECT error_code, count(*) AS mentions, count(DISTINCT (db_id, con_name, log_id)) AS runs,
       count(DISTINCT (db_id, con_name, log_id)) FILTER (codes[1] = error_code) AS leading_runs,
       count(DISTINCT (db_id, con_name, owner, job_name)) AS job_count, count(DISTINCT db_id) AS database_count,
       min(log_date) AS first_seen, max(log_date) AS last_seen
FROM (SELECT *, unnest(codes) AS error_code FROM stacks)
GROUP BY error_code
