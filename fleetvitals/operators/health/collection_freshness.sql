-- When each database was last heard from, per polled table.
WITH heard AS (
    SELECT db_id, 'session_samples' AS feed, max(sample_ts) AS last_seen FROM session_samples GROUP BY db_id
    UNION ALL SELECT db_id, 'awr_snapshots', max(end_interval_time) FROM awr_snapshots GROUP BY db_id
    UNION ALL SELECT db_id, 'tablespace_polls', max(polled_at) FROM tablespace_polls GROUP BY db_id
    UNION ALL SELECT db_id, 'database_polls', max(polled_at) FROM database_polls GROUP BY db_id
), expected AS (
    SELECT db_id, unnest(['session_samples', 'awr_snapshots', 'tablespace_polls', 'database_polls']) AS feed,
           unnest([24, 6, 48, 96]) AS allowed_hours
    FROM (SELECT DISTINCT db_id FROM heard)
)
SELECT db_id, feed, last_seen,
       date_diff('microsecond', last_seen, TIMESTAMP '2025-03-11 12:00:00') / 3600e6 AS age_hours,
       CASE WHEN last_seen IS NULL THEN 'missing' WHEN age_hours > allowed_hours THEN 'stale' ELSE 'fresh' END
           AS finding
FROM expected LEFT JOIN heard USING (db_id, feed)
