-- The rows of the active-session reports per container.
SELECT db_id, con_name, wait_class, event, sql_id, count(*) AS samples, count(DISTINCT inst_id) AS instance_count,
       count(DISTINCT (inst_id, sid, serial_no)) AS sessions,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY db_id, con_name) AS pct_activity,
       format('ashrpt_global_{}_250308_1200_1200.txt', con_name) AS file_name
FROM {{active_samples}}
WHERE sample_ts >= '2025-03-08 12:00:00' AND sample_ts < '2025-03-11 12:00:00' AND con_name IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
