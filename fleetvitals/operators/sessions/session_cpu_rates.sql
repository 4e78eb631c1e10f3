-- The CPU that each session used between two readings of its counter.
WITH readings AS (
    SELECT db_id, sample_ts, inst_id, sid, s.serial_no, max(stat_value) AS ticks
    FROM session_samples s
    JOIN session_resources USING (db_id, sample_ts, inst_id, sid)
    JOIN {{statistic_names}} USING (db_id, statistic_no)
    WHERE view_name = 'sesstat' AND name = 'CPU used by this session' AND stat_value IS NOT NULL
    GROUP BY ALL
)
SELECT db_id, sample_ts, inst_id, sid, serial_no, lag(sample_ts) OVER w AS previous_ts,
       CASE WHEN ticks >= lag(ticks) OVER w THEN (ticks - lag(ticks) OVER w) / 100 END AS cpu_s,
       cpu_s / (date_diff('microsecond', previous_ts, sample_ts) / 1e6) AS cpu_share
FROM readings
WINDOW w AS (PARTITION BY db_id, inst_id, sid, serial_no ORDER BY sample_ts)
QUALIFY previous_ts IS NOT NULL
