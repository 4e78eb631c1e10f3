-- What the session lake holds after all deliveries.
SELECT sample_ts::DATE AS sample_date,
       CASE WHEN logon_time > sample_ts THEN 'logon_after_sample'
            WHEN seconds_in_wait < 0 OR last_call_et < 0 THEN 'negative_seconds'
            WHEN (blocking_instance IS NULL) <> (blocking_session IS NULL) THEN 'half_blocker'
            ELSE 'loaded' END AS outcome,
       count(*) AS samples, count(DISTINCT db_id) AS database_count,
       count(*) FILTER (shipped_at > sample_ts + INTERVAL 600 SECOND) AS late_samples
FROM {{distinct_samples}}
GROUP BY 1, 2
