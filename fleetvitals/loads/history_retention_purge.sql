-- Per history, the rows that have outlived its retention and those that have not.
WITH retained AS (
    SELECT db_id, dbid, max(retention_s) AS retention_s
    FROM (SELECT db_id, unnest(containers, recursive := true) FROM {{latest_polls}})
    JOIN (SELECT db_id, unnest(snapshot_controls, recursive := true) FROM {{latest_polls}}) USING (db_id, con_id)
    GROUP BY ALL
), limits AS (
    SELECT db_id, dbid, max(snap_id) AS purged_through
    FROM (SELECT db_id, dbid, snap_id, max(end_interval_time) AS ended FROM awr_snapshots GROUP BY ALL)
    JOIN retained USING (db_id, dbid)
    WHERE epoch(TIMESTAMP '2025-03-18' - ended) > retention_s
    GROUP BY ALL
), judged AS (
    SELECT *, coalesce(snap_id <= purged_through, false) AS purged
    FROM (SELECT db_id, dbid, snap_id, true AS is_snapshot FROM {{distinct_snapshots}}
          UNION ALL SELECT db_id, dbid, snap_id, false FROM {{distinct_sqlstats}})
    LEFT JOIN retained USING (db_id, dbid) LEFT JOIN limits USING (db_id, dbid)
)
SELECT db_id, dbid, retention_s, purged_through,
       count(*) FILTER (is_snapshot AND purged) AS snapshots_purged,
       count(*) FILTER (is_snapshot AND NOT purged) AS snapshots_kept,
       count(*) FILTER (NOT is_snapshot AND purged) AS sqlstats_purged,
       count(*) FILTER (NOT is_snapshot AND NOT purged) AS sqlstats_kept
FROM judged GROUP BY ALL
