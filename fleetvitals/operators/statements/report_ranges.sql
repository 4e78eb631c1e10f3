-- The snapshot range and label for every history and scheduled hour.
SELECT db_id, dbid, requested_at, begin_snap, end_snap, outcome, label FROM {{hourly_ranges}} WHERE span = 1
