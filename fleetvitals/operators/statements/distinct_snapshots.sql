-- Each snapshot of each instance once.
SELECT DISTINCT * EXCLUDE (advisor_tasks) FROM awr_snapshots
