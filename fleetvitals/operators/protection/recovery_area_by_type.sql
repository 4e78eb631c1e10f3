-- What fills each recovery area.
SELECT db_id, unnest(recovery_usage, recursive := true) FROM {{latest_polls}}
