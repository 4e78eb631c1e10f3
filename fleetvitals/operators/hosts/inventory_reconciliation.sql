-- Each database on each host: whether it is listed, monitored or both.
WITH listed AS (
    SELECT DISTINCT upper(split_part(host_name, '.', 1)) AS short_host, upper(entry_name) AS db_unique_name,
                    true AS is_listed
    FROM {{database_inventory}} WHERE regexp_matches(entry_name, '^[A-Za-z]')
), monitored AS (
    SELECT upper(split_part(host_name, '.', 1)) AS short_host, upper(db_unique_name) AS db_unique_name,
           min(db_id) AS db_id
    FROM (SELECT db_id, db_unique_name, unnest(instances, recursive := true) FROM {{latest_polls}})
    WHERE host_name IS NOT NULL GROUP BY 1, 2
)
SELECT short_host, db_unique_name,
       CASE WHEN db_id IS NULL THEN 'unmonitored' WHEN is_listed THEN 'matched' ELSE 'unlisted' END AS finding, db_id
FROM listed FULL JOIN monitored USING (short_host, db_unique_name)
