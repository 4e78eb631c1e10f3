-- The containers that reports are made for.
SELECT DISTINCT db_id, dbid, name AS con_name, db_unique_name
FROM (SELECT db_id, db_unique_name, unnest(containers, recursive := true) FROM {{latest_polls}})
WHERE dbid IS NOT NULL AND name IS NOT NULL
