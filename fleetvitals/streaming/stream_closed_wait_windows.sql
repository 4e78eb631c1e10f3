-- Five-minute totals of the timely non-idle waits, for the windows that ended ten minutes before the final clock.
SELECT time_bucket(INTERVAL 5 MINUTE, sample_ts) AS window_start, db_id, inst_id, event, wait_class,
       count(*) AS samples, sum(seconds_in_wait)::BIGINT AS total_seconds_in_wait,
       sum(wait_time)::BIGINT AS total_wait_time
FROM {{timely_samples}}
WHERE wait_class <> 'Idle' AND clock >= window_start + INTERVAL 15 MINUTE
GROUP BY ALL
