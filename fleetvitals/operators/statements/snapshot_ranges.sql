-- Per history, the snapshot interval that follows one point in time.
SELECT db_id, dbid, begin_snap, end_snap, begin_time, end_time, outcome
FROM {{hourly_ranges}}
WHERE span = 1 AND requested_at = '2025-03-10 12:00:00'
