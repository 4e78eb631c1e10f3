-- The rows of the comparisons of all instances with the first two.
WITH taken AS (
    SELECT db_id, dbid, snap_id, min(end_interval_time) AS taken_at FROM awr_snapshots GROUP BY ALL
), periods AS (
    SELECT db_id, dbid, begin_snap, e.snap_id AS end_snap, b.taken_at AS begin_time, e.taken_at AS end_time,
           if(requested_at = '2025-03-09 08:00:00', 1, 2) AS side, if(side = 2, [1, 2], NULL) AS chosen
    FROM {{hourly_begin_snapshots}} JOIN taken b USING (db_id, dbid) JOIN taken e USING (db_id, dbid)
    WHERE requested_at IN ('2025-03-09 08:00:00', '2025-03-10 08:00:00')
      AND b.snap_id = begin_snap AND e.snap_id = begin_snap + 8
)
SELECT * EXCLUDE (labels),
       format('awrdiff_global_rac_{}__{}_1,2_{}.html', con_name, labels[1], labels[2]) AS file_name
FROM {{compared_statements}}
