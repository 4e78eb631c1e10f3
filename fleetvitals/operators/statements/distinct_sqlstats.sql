-- Each row of the workload history once.
SELECT DISTINCT * FROM awr_sqlstats
