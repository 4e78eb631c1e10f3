-- Each circle of waits, from its least member.
WITH looping AS (
    SELECT *, list_min(path[list_position(path, target):]) AS leader FROM {{wait_paths}} WHERE loops
)
SELECT db_id, sample_ts, leader[1]::INT AS inst_id, leader[2] AS sid,
       (count(*) FILTER (node = target))::INT AS cycle_length,
       max(array_to_string([array_to_string(member, ':') FOR member IN path], '>')) FILTER (node = leader)
           AS cycle_path,
       count(*) FILTER (node <> target) AS stuck_behind
FROM looping
GROUP BY db_id, sample_ts, leader
