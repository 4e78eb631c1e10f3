-- Undo tablespaces with live extents, at every poll.
SELECT db_id, polled_at, con_name, tablespace_name, list_sum([f.bytes FOR f IN data_files]) / 1048576 AS size_mb,
       list_sum(live) / 1048576 AS used_mb, size_mb - used_mb AS free_mb
FROM (SELECT *, [e.bytes FOR e IN undo_extents IF e.status <> 'EXPIRED'] AS live FROM {{distinct_tablespaces}})
WHERE contents = 'UNDO' AND len(data_files) > 0 AND len(live) > 0
