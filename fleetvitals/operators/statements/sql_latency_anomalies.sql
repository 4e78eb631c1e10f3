-- Snapshots in which a statement's latency is more than six median deviations above its median.
WITH latencies AS (
    SELECT db_id, dbid, con_dbid, sql_id, snap_id, sum(elapsed_time_delta) / sum(executions_delta) / 1e6 AS latency_s
    FROM {{distinct_sqlstats}}
    WHERE executions_delta > 0 AND elapsed_time_delta IS NOT NULL
    GROUP BY ALL
), sorted AS (
    SELECT db_id, dbid, con_dbid, sql_id, count(*) AS n, list(latency_s ORDER BY latency_s) AS points
    FROM latencies GROUP BY ALL
), usual AS (
    SELECT *, (points[(n + 1) // 2] + points[n // 2 + 1]) / 2 AS median_s FROM sorted WHERE n >= 10
), spread AS (
    SELECT *, (gaps[(n + 1) // 2] + gaps[n // 2 + 1]) / 2 AS mad_s
    FROM (SELECT *, list_sort([abs(point - median_s) FOR point IN points]) AS gaps FROM usual)
)
SELECT latencies.*, median_s, mad_s, (latency_s - median_s) / nullif(mad_s, 0) AS score
FROM latencies JOIN spread USING (db_id, dbid, con_dbid, sql_id)
WHERE score > 6
