-- The 20 statements that cost the fleet's root histories the most time each day.
WITH daily AS (
    SELECT begin_interval_time::DATE AS activity_date, sql_id,
           coalesce(sum(elapsed_time_delta), 0)::BIGINT AS elapsed_us,
           coalesce(sum(executions_delta), 0)::BIGINT AS executions, count(DISTINCT db_id) AS database_count
    FROM {{distinct_sqlstats}}
    JOIN {{root_histories}} USING (db_id, dbid)
    JOIN {{distinct_snapshots}} USING (db_id, dbid, instance_number, snap_id)
    GROUP BY ALL
)
SELECT activity_date, row_number() OVER (PARTITION BY activity_date ORDER BY elapsed_us DESC, sql_id)::INT AS day_rank,
       sql_id, elapsed_us, executions, database_count,
       100 * (elapsed_us / nullif(sum(elapsed_us) OVER (PARTITION BY activity_date), 0)) AS pct_of_day, sql_text
FROM daily
LEFT JOIN (SELECT sql_id, left(min(sql_fulltext), 75) AS sql_text FROM sql_cursors GROUP BY sql_id) USING (sql_id)
QUALIFY day_rank <= 20
