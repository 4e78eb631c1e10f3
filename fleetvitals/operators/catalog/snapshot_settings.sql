-- Each container's snapshot interval and retention.
SELECT db_id, con_id, max(snap_interval_s) AS snap_interval_s, max(retention_s) AS retention_s
FROM (SELECT db_id, unnest(snapshot_controls, recursive := true) FROM {{latest_polls}})
WHERE con_id IS NOT NULL
GROUP BY db_id, con_id
