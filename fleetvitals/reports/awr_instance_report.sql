-- The rows of the workload reports per instance.
SELECT * EXCLUDE (db_unique_name, label, span), elapsed_us / 1e6 / nullif(executions, 0) AS elapsed_s_per_exec,
       format('awr_{}_{}_{}_{}.html', db_unique_name, con_name, instance_number, label) AS file_name
FROM {{working_day_plans}}
WHERE span = 8
