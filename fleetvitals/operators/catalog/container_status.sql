-- Every container on every instance.
SELECT db_id, con_id, inst_id, dbid, name AS con_name, open_mode, restricted, open_time,
       date_diff('microsecond', open_time, polled_at) / 1e6 AS uptime_s
FROM (SELECT db_id, polled_at, unnest(containers, recursive := true) FROM {{latest_polls}})
