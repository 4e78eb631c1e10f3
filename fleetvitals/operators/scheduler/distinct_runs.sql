-- Each scheduler run once.
SELECT DISTINCT * FROM job_runs
