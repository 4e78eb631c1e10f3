-- Active samples per poll during backups and outside them.
WITH polls AS (
    SELECT *, EXISTS (FROM {{current_backup_jobs}} j
                      WHERE j.db_id = p.db_id AND start_time <= sample_ts
                        AND (end_time IS NULL OR sample_ts < end_time)) AS during
    FROM (SELECT DISTINCT db_id, sample_ts FROM session_samples) p
), waits AS (
    SELECT db_id, wait_class, count(*) FILTER (during) AS samples_during,
           count(*) FILTER (NOT during) AS samples_outside
    FROM {{active_samples}} JOIN polls USING (db_id, sample_ts) GROUP BY db_id, wait_class
), counts AS (
    SELECT db_id, count(*) FILTER (during) AS polls_during, count(*) FILTER (NOT during) AS polls_outside
    FROM polls GROUP BY db_id
)
SELECT *, samples_during / nullif(polls_during, 0) AS avg_during,
       samples_outside / nullif(polls_outside, 0) AS avg_outside
FROM waits JOIN counts USING (db_id)
