-- Each instance with its flashback log, if it has one.
SELECT db_id, inst_id, db_unique_name, flashback_on, retention_target, oldest_flashback_time, flashback_size,
       estimated_flashback_size
FROM (SELECT db_id, db_unique_name, flashback_on, unnest(instances, recursive := true) FROM {{latest_polls}})
LEFT JOIN (SELECT db_id, unnest(flashback_logs, recursive := true) FROM {{latest_polls}}) USING (db_id, inst_id)
