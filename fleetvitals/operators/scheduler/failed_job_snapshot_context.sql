-- The root snapshot that covers each failed run, and its heaviest statement.
WITH runs AS (
    SELECT db_id, con_name, log_id, job_name, log_date, dbid
    FROM {{distinct_runs}}
    LEFT JOIN (SELECT db_id, min(dbid) AS dbid FROM {{root_histories}} GROUP BY db_id) USING (db_id)
    WHERE status = 'FAILED'
), candidates AS (
    SELECT *, (SELECT min(snap_id) FROM awr_snapshots
               WHERE db_id = r.db_id AND dbid = r.dbid AND end_interval_time >= r.log_date) AS candidate
    FROM runs r
), covered AS (
    SELECT * EXCLUDE (candidate),
           (SELECT min(snap_id) FROM awr_snapshots
            WHERE db_id = c.db_id AND dbid = c.dbid AND snap_id = c.candidate AND begin_interval_time <= c.log_date)
               AS snap_id
    FROM candidates c
), leaders AS (
    SELECT db_id, dbid, snap_id, sql_id AS top_sql_id, coalesce(sum(elapsed_time_delta), 0)::BIGINT AS top_elapsed_us
    FROM {{distinct_sqlstats}} GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY db_id, dbid, snap_id ORDER BY top_elapsed_us DESC, top_sql_id) = 1
)
SELECT * FROM covered LEFT JOIN leaders USING (db_id, dbid, snap_id)
