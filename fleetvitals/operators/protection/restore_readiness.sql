-- Per database, the backups and redo logs that a restore to the example time takes, and whether all are there.
WITH usable AS (
    SELECT * FROM {{current_backup_jobs}}
    WHERE status IN ('COMPLETED', 'COMPLETED WITH WARNINGS') AND end_time BETWEEN start_time AND TIMESTAMP '2025-03-11'
), bases AS (
    SELECT db_id, start_time AS base_start, input_type = 'DB INCR' AS rolls_forward FROM usable
    WHERE input_type = 'DB FULL'
       OR input_type = 'DB INCR' AND list_contains(list_transform(set_details, lambda d: d.incremental_level), 0)
    QUALIFY row_number() OVER (PARTITION BY db_id ORDER BY base_start DESC, rolls_forward DESC) = 1
), chains AS (
    SELECT b.db_id, base_start, 1 + count(u.db_id) AS backups_needed,
           coalesce(max(u.start_time), base_start) AS redo_from
    FROM bases AS b
    LEFT JOIN usable AS u
        ON u.db_id = b.db_id AND rolls_forward AND u.input_type = 'DB INCR' AND u.start_time > base_start
    GROUP BY b.db_id, base_start
), threads AS (
    SELECT db_id, coalesce(max(sequence_no) FILTER (first_time <= redo_from), min(sequence_no)) AS low,
           max(sequence_no) FILTER (first_time <= TIMESTAMP '2025-03-11') AS high,
           coalesce(list(DISTINCT sequence_no) FILTER (archived = 'YES'), []) AS archived
    FROM archived_logs JOIN chains USING (db_id) GROUP BY db_id, thread_no
), logs AS (
    SELECT db_id, sum(high - low + 1) AS needed,
           sum(high - low + 1 - len(list_filter(archived, lambda n: n >= low AND n <= high))) AS missing
    FROM threads GROUP BY db_id
)
SELECT db_id, base_start, coalesce(backups_needed, 0) AS backups_needed, redo_from,
       coalesce(needed, 0)::BIGINT AS logs_needed, coalesce(missing, 0)::BIGINT AS logs_missing,
       CASE WHEN base_start IS NULL THEN 'no_backup' WHEN logs_needed = 0 THEN 'no_redo'
            WHEN logs_missing > 0 THEN 'redo_gap' ELSE 'ready' END AS verdict
FROM (SELECT DISTINCT db_id FROM database_polls) LEFT JOIN chains USING (db_id) LEFT JOIN logs USING (db_id)
