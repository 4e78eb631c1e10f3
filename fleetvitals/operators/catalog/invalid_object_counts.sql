-- Invalid objects by owner and type, and per container.
SELECT db_id, con_name, false AS is_total, owner, object_type, count(*) AS invalid_count
FROM {{invalid_object_details}} GROUP BY db_id, con_name, owner, object_type
UNION ALL
SELECT db_id, con_name, true, NULL, NULL, count(*) FROM {{invalid_object_details}} GROUP BY db_id, con_name
