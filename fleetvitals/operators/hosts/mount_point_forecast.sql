-- Least-squares growth of each watched file system with three or more listings.
WITH readings AS (
    SELECT host_name, mounted_on, captured_at, max(used_bytes) / 1048576 AS used,
           max(used_bytes + avail_bytes) / 1048576 AS most
    FROM {{file_system_lines}} WHERE watched GROUP BY ALL
), trends AS (
    SELECT host_name, mounted_on, count(*) AS polls, arg_max(used, captured_at) AS used_mb,
           arg_max(most, captured_at) AS max_mb, regr_slope(used, epoch(captured_at)) * 86400 AS slope
    FROM readings WHERE most IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (slope), if(abs(slope) <= 0.001, 0, slope) AS growth_mb_per_day,
       CASE WHEN slope > 0.001 THEN greatest((max_mb - used_mb) / slope, 0) END AS days_to_full
FROM trends WHERE polls >= 3
