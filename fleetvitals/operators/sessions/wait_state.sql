-- The non-idle waits of every poll by container, instance and event.
SELECT db_id, sample_ts, con_name, inst_id, event, wait_class, count(*) AS sessions,
       sum(seconds_in_wait)::BIGINT AS total_seconds_in_wait, sum(wait_time)::BIGINT AS total_wait_time
FROM {{distinct_samples}}
WHERE wait_class <> 'Idle'
GROUP BY ALL
