-- The rows of the active-session reports per instance.
SELECT db_id, inst_id, wait_class, event, sql_id, count(*) AS samples, count(DISTINCT (sid, serial_no)) AS sessions,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY db_id, inst_id) AS pct_activity,
       format('ashrpt_inst_{}__250310_0600_2200.html', inst_id) AS file_name
FROM {{active_samples}}
WHERE sample_ts >= '2025-03-10 06:00:00' AND sample_ts < '2025-03-10 22:00:00'
GROUP BY 1, 2, 3, 4, 5
