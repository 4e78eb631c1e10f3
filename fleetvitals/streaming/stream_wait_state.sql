-- Five-minute totals of non-idle waits over all samples.
SELECT time_bucket(INTERVAL 5 MINUTE, sample_ts) AS window_start, db_id, inst_id, event, wait_class,
       count(*) AS samples, sum(seconds_in_wait)::BIGINT AS total_seconds_in_wait,
       sum(wait_time)::BIGINT AS total_wait_time
FROM {{distinct_samples}}
WHERE wait_class <> 'Idle'
GROUP BY ALL
