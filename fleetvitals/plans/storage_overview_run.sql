-- The number of records in each section of the storage overview.
WITH records (section, db_id) AS (
    SELECT 'disk_group_usage', db_id FROM {{disk_group_usage}}
    UNION ALL
    SELECT 'control_file_list', db_id FROM {{control_file_list}}
    UNION ALL
    SELECT 'redo_log_layout', db_id FROM {{redo_log_layout}}
    UNION ALL
    SELECT 'data_file_layout', db_id FROM {{data_file_layout}}
    UNION ALL
    SELECT 'tablespace_utilization', db_id FROM {{tablespace_utilization}} WHERE con_name = 'CDB$ROOT'
    UNION ALL
    SELECT 'mount_point_usage', NULL FROM {{mount_point_usage}}
    UNION ALL
    SELECT 'mount_point_alerts', NULL FROM {{mount_point_alerts}}
)
SELECT section, db_id, count(*) AS row_count FROM records GROUP BY ALL
