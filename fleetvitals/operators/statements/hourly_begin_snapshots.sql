-- Per history and full hour of the report schedule, the least snapshot that ends at or after it.
SELECT db_id, dbid, requested_at, min(snap_id) FILTER (end_interval_time >= requested_at) AS begin_snap
FROM (SELECT db_id, dbid, snap_id, end_interval_time,
             unnest(generate_series(TIMESTAMP '2025-03-08', TIMESTAMP '2025-03-11 12:00:00', INTERVAL 1 HOUR))
                 AS requested_at
      FROM awr_snapshots)
GROUP BY 1, 2, 3
