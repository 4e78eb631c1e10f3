-- The names of each database's session statistics.
SELECT db_id, unnest(stat_names, recursive := true) FROM {{latest_polls}}
