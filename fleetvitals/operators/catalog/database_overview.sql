-- Every instance with the mode and role of its database.
SELECT db_id, polled_at, i.inst_id, i.instance_name, i.host_name, i.startup_time, open_mode, i.logins, log_mode,
       i.status, database_role, controlfile_type
FROM (SELECT *, unnest(instances) AS i FROM {{latest_polls}})
