-- Least-squares growth of each permanent tablespace with three or more polls.
WITH readings AS (
    SELECT db_id, con_name, tablespace_name, polled_at,
           (list_sum([f.bytes FOR f IN data_files]) - coalesce(list_sum(free_extents), 0)) / 1048576 AS used,
           coalesce(list_sum([if(f.autoextensible = 'YES', f.maxbytes, f.bytes) FOR f IN data_files]), 0) / 1048576
               AS most
    FROM {{distinct_tablespaces}} WHERE contents = 'PERMANENT'
), trends AS (
    SELECT db_id, con_name, tablespace_name, count(*) AS polls, arg_max(used, polled_at) AS used_mb,
           arg_max(most, polled_at) AS max_mb, regr_slope(used, epoch(polled_at) / 86400) AS slope
    FROM readings WHERE used IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (slope), if(abs(slope) <= 0.001, 0, slope) AS growth_mb_per_day,
       CASE WHEN slope > 0.001 THEN greatest((max_mb - used_mb) / slope, 0) END AS days_to_full
FROM trends WHERE polls >= 3
