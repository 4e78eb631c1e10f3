-- Each database's current redo log groups with their members.
SELECT db_id, thread_no, group_no, member, archived, status, bytes / 1048576 AS size_mb
FROM (SELECT db_id, unnest(redo_logs, recursive := true) FROM {{latest_polls}})
JOIN (SELECT db_id, unnest(redo_members, recursive := true) FROM {{latest_polls}}) USING (db_id, group_no)
