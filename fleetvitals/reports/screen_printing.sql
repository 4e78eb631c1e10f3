-- The main cells of every line of the three daily screens. Sizes and shares are rounded as whole hundredths.
WITH amounts AS (
    SELECT *, list_transform(
        [{'value': allocated_mb, 'digits': 8, 'zero': is_temporary}, {'value': used_mb, 'digits': 8, 'zero': false},
         {'value': free_mb, 'digits': 8, 'zero': false}, {'value': used_pct, 'digits': 3, 'zero': false},
         {'value': max_mb, 'digits': 8, 'zero': false},
         {'value': used_pct_of_max, 'digits': 3, 'zero': NOT is_temporary}],
        lambda a: struct_insert(a, cents := round(a.value::VARCHAR::DECIMAL(38, 16) * 100)::HUGEINT)) AS shown
    FROM {{tablespace_utilization}}
)
SELECT 'active_sessions' AS screen, db_id, con_name, sample_ts AS poll_ts, row_number() OVER listing AS line_no,
       concat(nullif(inst_id, lag(inst_id) OVER listing), '|', username, '|', sid, '|',
              strftime(logon_time, '%d%b %H:%M'), '|', round(last_call_min)::BIGINT) AS cells
FROM {{active_sessions}}
WINDOW listing AS (PARTITION BY db_id, con_name, sample_ts ORDER BY inst_id, sid)
UNION ALL
SELECT 'tablespace_utilization', db_id, con_name, polled_at,
       row_number() OVER (PARTITION BY db_id, con_name, polled_at ORDER BY used_pct_of_max DESC, tablespace_name),
       tablespace_name || '|' || array_to_string(list_transform(shown, lambda a: if(
           abs(a.cents) >= 100 * 10 ** a.digits, '#',
           concat(if(a.cents < 0, '-', ''), if(a.zero OR abs(a.cents) >= 100, format('{:,}', abs(a.cents) // 100), ''),
                  '.', lpad((abs(a.cents) % 100)::VARCHAR, 2, '0')))), '|')
FROM amounts
UNION ALL
SELECT 'failed_job_runs', db_id, con_name, NULL,
       row_number() OVER (PARTITION BY db_id, con_name ORDER BY log_date, log_id),
       concat(job_name, '|', upper(strftime(log_date, '%d-%b-%y %H:%M')), '|',
              printf('%s%03d %02d:%02d:%02d', if(run_s < 0, '-', '+'), abs(run_s) // 86400, abs(run_s) // 3600 % 24,
                     abs(run_s) // 60 % 60, abs(run_s) % 60), '|', error_no)
FROM {{failed_job_runs}}
