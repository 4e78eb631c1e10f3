-- Each container with its instances and snapshot settings.
WITH lists AS (
    SELECT db_id, string_agg(inst_id, ',' ORDER BY inst_id) AS listed
    FROM (SELECT DISTINCT db_id, inst_id FROM {{database_overview}}) GROUP BY db_id
)
SELECT DISTINCT db_id, con_id, dbid, con_name, db_unique_name, coalesce(listed, '') AS instance_list,
                snap_interval_s, retention_s
FROM {{container_status}}
JOIN {{latest_polls}} USING (db_id)
LEFT JOIN lists USING (db_id)
LEFT JOIN {{snapshot_settings}} USING (db_id, con_id)
WHERE con_id IS NOT NULL AND dbid IS NOT NULL AND con_name IS NOT NULL
