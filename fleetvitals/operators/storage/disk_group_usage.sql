-- Each database's disk groups and their total.
WITH listed AS (
    SELECT db_id, false AS is_total, name AS group_name, sector_size, block_size, allocation_unit_size, state,
           type AS group_type, total_mb, total_mb - free_mb AS used_mb, free_mb,
           sign(used_mb) * sign(total_mb) * ((20000 * abs(used_mb) + abs(total_mb)) // nullif(2 * abs(total_mb), 0))
               / 100 AS pct_used
    FROM (SELECT db_id, unnest(disk_groups, recursive := true) FROM {{latest_polls}})
)
SELECT * FROM listed
UNION ALL BY NAME
SELECT db_id, true AS is_total, sum(total_mb)::BIGINT AS total_mb, sum(used_mb)::BIGINT AS used_mb,
       sum(free_mb)::BIGINT AS free_mb
FROM listed GROUP BY db_id
