-- Every startup of an instance but its first, with the time since it was last seen.
SELECT db_id, instance_number, startup_time, lag(startup_time) OVER w AS previous_startup,
       lag(last_end) OVER w AS last_seen, date_diff('microsecond', last_seen, startup_time) / 1e6 AS max_downtime_s
FROM (SELECT db_id, instance_number, startup_time, max(end_interval_time) AS last_end FROM awr_snapshots GROUP BY ALL)
WINDOW w AS (PARTITION BY db_id, instance_number ORDER BY startup_time)
QUALIFY previous_startup IS NOT NULL
