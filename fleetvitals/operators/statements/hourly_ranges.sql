-- Per history, scheduled hour and span of 1, 4 or 8 snapshots: both ends and their times on instance 1.
SELECT r.*, begin_snap + span AS end_snap, b.end_interval_time AS begin_time, e.end_interval_time AS end_time,
       CASE WHEN begin_snap IS NULL THEN 'no_snapshot' WHEN b.snap_id IS NULL THEN 'begin_missing'
            WHEN e.snap_id IS NULL THEN 'end_missing' ELSE 'ok' END AS outcome,
       strftime(begin_time, '%y%m%d_%H%M_') || strftime(end_time, '%H%M') AS label
FROM (SELECT *, unnest([1, 4, 8]) AS span FROM {{hourly_begin_snapshots}}) r
LEFT JOIN {{first_instance_snapshots}} b ON b.db_id = r.db_id AND b.dbid = r.dbid AND b.snap_id = begin_snap
LEFT JOIN {{first_instance_snapshots}} e ON e.db_id = r.db_id AND e.dbid = r.dbid AND e.snap_id = begin_snap + span
