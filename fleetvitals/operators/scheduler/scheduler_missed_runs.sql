-- Per scheduler job, the slots of its calendar and those without a run.
WITH polls AS (
    SELECT *, lead(polled_at) OVER (PARTITION BY db_id ORDER BY polled_at) AS next_poll
    FROM (SELECT DISTINCT db_id, polled_at, scheduler_jobs FROM database_polls)
), entries AS (
    SELECT *, to_minutes(coalesce(try_cast(regexp_extract(repeat_interval, '[0-9]+') AS INT), 1)
              * CASE repeat_interval[6] WHEN 'M' THEN 1 WHEN 'H' THEN 60 WHEN 'D' THEN 1440 ELSE 10080 END) AS period
    FROM (SELECT db_id, polled_at, next_poll, unnest(scheduler_jobs, recursive := true) FROM polls)
    WHERE state IN ('SCHEDULED', 'RUNNING') AND con_name || owner || job_name IS NOT NULL
      AND regexp_full_match(repeat_interval, 'FREQ=(MINUTELY|HOURLY|DAILY|WEEKLY)(;INTERVAL=[1-9][0-9]{0,2})?')
), slots AS (
    SELECT DISTINCT db_id, con_name, owner, job_name, starts, starts + period AS ends
    FROM (SELECT *, unnest(generate_series(next_run_date, TIMESTAMP '2025-03-11 12:00' - period, period)) AS starts
          FROM entries)
    WHERE starts >= polled_at AND (next_poll IS NULL OR starts < next_poll)
), judged AS (
    SELECT *, NOT EXISTS (FROM job_runs r
                          WHERE r.db_id = s.db_id AND r.con_name = s.con_name AND r.owner = s.owner
                            AND r.job_name = s.job_name AND log_date >= starts AND log_date < ends) AS missed
    FROM slots s
)
SELECT db_id, con_name, owner, job_name, count(*) AS due_runs, count(*) FILTER (missed) AS missed_runs,
       min(starts) FILTER (missed) AS first_missed_at, max(starts) FILTER (missed) AS last_missed_at
FROM judged GROUP BY ALL
