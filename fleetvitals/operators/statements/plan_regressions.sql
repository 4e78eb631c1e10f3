-- Statements whose current plan is at least twice as slow as their best other plan.
WITH plans AS (
    SELECT db_id, dbid, con_dbid, sql_id, plan_hash_value AS plan, min(snap_id) AS first_snap,
           max(snap_id) AS last_snap, sum(elapsed_time_delta) / sum(executions_delta) / 1e6 AS cost
    FROM {{distinct_sqlstats}}
    WHERE executions_delta > 0 AND elapsed_time_delta IS NOT NULL AND plan_hash_value <> 0
    GROUP BY ALL
), latest AS (
    SELECT * FROM plans
    QUALIFY row_number() OVER (PARTITION BY db_id, dbid, con_dbid, sql_id
                               ORDER BY last_snap DESC, first_snap DESC, plan DESC) = 1
), compared AS (
    SELECT db_id, dbid, con_dbid, sql_id, c.plan AS current_plan, o.plan AS best_plan, c.first_snap AS since_snap,
           c.cost AS current_s, o.cost AS best_s
    FROM latest c JOIN plans o USING (db_id, dbid, con_dbid, sql_id)
    WHERE o.plan <> c.plan
    QUALIFY row_number() OVER (PARTITION BY db_id, dbid, con_dbid, sql_id ORDER BY o.cost, o.plan) = 1
)
SELECT *, current_s / nullif(best_s, 0) AS slowdown FROM compared WHERE best_s > 0 AND current_s >= 2 * best_s
