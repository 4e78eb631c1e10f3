-- How evenly a cluster's instances share statement time in each snapshot.
WITH loads AS (
    SELECT db_id, dbid, snap_id, instance_number, coalesce(sum(elapsed_time_delta), 0) AS spent
    FROM {{distinct_snapshots}} LEFT JOIN {{distinct_sqlstats}} USING (db_id, dbid, instance_number, snap_id)
    GROUP BY ALL
)
SELECT db_id, dbid, snap_id, count(*) AS instance_count, sum(spent)::BIGINT AS elapsed_us,
       first(instance_number ORDER BY spent DESC, instance_number) AS busiest_instance,
       max(spent) / (nullif(sum(spent), 0) / count(*)) AS imbalance
FROM loads
GROUP BY 1, 2, 3
HAVING count(*) >= 2
