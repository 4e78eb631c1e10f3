-- The pieces of each job's written sets, by kind.
SELECT db_id, session_recid, session_stamp,
       coalesce(sum(pieces) FILTER (controlfile_included = 'YES'), 0)::BIGINT AS cf_pieces,
       coalesce(sum(pieces) FILTER (controlfile_included = 'NO' AND backup_type = 'D' AND incremental_level IS NULL),
                0)::BIGINT AS df_pieces,
       coalesce(sum(pieces) FILTER (backup_type = 'D' AND incremental_level = 0), 0)::BIGINT AS i0_pieces,
       coalesce(sum(pieces) FILTER (backup_type = 'I' AND incremental_level = 1), 0)::BIGINT AS i1_pieces,
       coalesce(sum(pieces) FILTER (backup_type = 'L'), 0)::BIGINT AS log_pieces
FROM (SELECT db_id, session_recid, session_stamp, unnest(set_details, recursive := true) FROM {{current_backup_jobs}})
JOIN (SELECT db_id, session_recid, session_stamp, unnest(backup_sets, recursive := true) FROM {{current_backup_jobs}})
     USING (db_id, session_recid, session_stamp, set_stamp, set_count)
WHERE input_file_scan_only = 'NO'
GROUP BY 1, 2, 3
