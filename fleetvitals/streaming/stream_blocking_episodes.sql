-- Each blocker's episodes over all samples.
WITH polls AS (
    SELECT db_id, coalesce(blocking_instance, inst_id) AS blocker_inst_id, blocking_session AS blocker_sid, sample_ts,
           count(*) AS waiters, max(seconds_in_wait) AS longest
    FROM {{blocking_sessions}} GROUP BY ALL
), breaks AS (
    SELECT *, lag(sample_ts) OVER (PARTITION BY db_id, blocker_inst_id, blocker_sid ORDER BY sample_ts) AS previous
    FROM polls
), numbered AS (
    SELECT *, sum(if(sample_ts > previous + INTERVAL 15 MINUTE, 1, 0))
                  OVER (PARTITION BY db_id, blocker_inst_id, blocker_sid ORDER BY sample_ts) AS episode
    FROM breaks
)
SELECT db_id, blocker_inst_id, blocker_sid, min(sample_ts) AS episode_start, max(sample_ts) AS episode_end,
       sum(waiters)::BIGINT AS waiter_samples, max(longest) AS max_wait_s
FROM numbered
GROUP BY db_id, blocker_inst_id, blocker_sid, episode
