-- Each sample that was sent within ten minutes of its poll, with the latest poll time of them all as the clock.
SELECT *, max(sample_ts) OVER () AS clock
FROM {{distinct_samples}} WHERE shipped_at BETWEEN sample_ts AND sample_ts + INTERVAL 10 MINUTE
