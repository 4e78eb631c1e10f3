-- Temporary space per tablespace and poll.
SELECT db_id, polled_at, con_name, tablespace_name, con_id,
       list_sum([f.bytes FOR f IN temp_files]) / 1048576 AS total_mb,
       list_sum([s.used_blocks FOR s IN sort_segments]) * block_size / 1048576 AS used_mb,
       total_mb - used_mb AS free_mb
FROM {{distinct_tablespaces}}
WHERE len(temp_files) > 0 AND len(sort_segments) > 0
