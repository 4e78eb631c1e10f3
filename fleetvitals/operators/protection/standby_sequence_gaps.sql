-- The ranges between neighbouring logs that the standby received.
WITH gaps AS (
    SELECT db_id, thread_no, sequence_no + 1 AS first_missing,
           lead(sequence_no) OVER (PARTITION BY db_id, thread_no ORDER BY sequence_no) - 1 AS last_missing
    FROM (SELECT DISTINCT db_id, thread_no, sequence_no FROM archived_logs WHERE dest_id = 2)
    QUALIFY last_missing >= first_missing
)
SELECT *, last_missing - first_missing + 1 AS missing_logs,
       (SELECT count(DISTINCT sequence_no) FROM archived_logs
        WHERE db_id = g.db_id AND thread_no = g.thread_no AND dest_id = 1 AND archived = 'YES'
          AND sequence_no BETWEEN first_missing AND last_missing) AS on_primary
FROM gaps g
