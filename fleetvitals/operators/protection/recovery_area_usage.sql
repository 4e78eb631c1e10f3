-- Size and fill level of each recovery area in whole numbers.
SELECT db_id, name AS dest_name, round(space_limit / 1048576)::BIGINT AS size_mb,
       round(space_used / 1048576)::BIGINT AS used_mb,
       CASE WHEN coalesce(space_used, 0) = 0 THEN 0
            ELSE sign(space_used) * sign(space_limit)
                 * ((200 * abs(space_used::HUGEINT) + abs(space_limit)) // nullif(2 * abs(space_limit), 0))
       END::BIGINT AS pct_used
FROM (SELECT db_id, unnest(recovery_dest) FROM {{latest_polls}} WHERE recovery_dest IS NOT NULL)
