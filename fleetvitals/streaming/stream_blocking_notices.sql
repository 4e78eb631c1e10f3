-- The notices on the episodes of the timely samples that are due at the final clock.
WITH polls AS (
    SELECT db_id, coalesce(blocking_instance, inst_id) AS blocker_inst_id, blocking_session AS blocker_sid, sample_ts,
           clock, count(*) AS waiters, max(seconds_in_wait) AS longest
    FROM {{timely_samples}} WHERE blocking_session IS NOT NULL GROUP BY ALL
), breaks AS (
    SELECT *, coalesce(sample_ts > lag(sample_ts) OVER blocker + INTERVAL 15 MINUTE, true) AS opens
    FROM polls WINDOW blocker AS (PARTITION BY db_id, blocker_inst_id, blocker_sid ORDER BY sample_ts)
), dated AS (
    SELECT *, max(if(opens, sample_ts, NULL)) OVER blocker AS episode_start
    FROM breaks WINDOW blocker AS (PARTITION BY db_id, blocker_inst_id, blocker_sid ORDER BY sample_ts)
)
SELECT db_id, blocker_inst_id, blocker_sid, episode_start, 'closed' AS notice, max(sample_ts) AS episode_end,
       sum(waiters)::BIGINT AS waiter_samples, max(longest) AS max_wait_s
FROM dated GROUP BY ALL HAVING max(clock) > max(sample_ts) + INTERVAL 25 MINUTE
UNION ALL
SELECT db_id, blocker_inst_id, blocker_sid, sample_ts, 'opened', NULL, waiters, longest
FROM breaks WHERE opens AND clock > sample_ts + INTERVAL 10 MINUTE
