-- The snapshots of instance 1, whose times label reports.
SELECT * EXCLUDE (instance_number) FROM {{distinct_snapshots}} WHERE instance_number = 1
