-- The histories that any poll lists for a root container.
SELECT DISTINCT db_id, dbid
FROM (SELECT db_id, unnest(containers, recursive := true) FROM database_polls)
WHERE con_id = 1
