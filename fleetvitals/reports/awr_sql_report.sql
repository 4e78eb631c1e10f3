-- The rows of the reports on the watched statement.
SELECT * EXCLUDE (sql_id, db_unique_name, label, span),
       elapsed_us / 1e6 / nullif(executions, 0) AS elapsed_s_per_exec,
       buffer_gets / nullif(executions, 0) AS gets_per_exec,
       format('awrsql_report_{}_{}_{}_{}.html', sql_id, con_name, instance_number, label) AS file_name
FROM {{working_day_plans}}
WHERE span = 1 AND sql_id = '21fyzwpj6gkjm'
