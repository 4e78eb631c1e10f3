-- The number of records in each section of the database overview.
WITH records (section, db_id) AS (
    SELECT 'database_overview', db_id FROM {{database_overview}}
    UNION ALL
    SELECT 'container_status', db_id FROM {{container_status}}
    UNION ALL
    SELECT 'backup_report', db_id FROM {{backup_report}}
    UNION ALL
    SELECT 'standby_sync', db_id FROM {{standby_sync}}
    UNION ALL
    SELECT 'archive_hourly', db_id FROM {{archive_hourly}}
    UNION ALL
    SELECT 'recovery_area_usage', db_id FROM {{recovery_area_usage}}
    UNION ALL
    SELECT 'recovery_area_by_type', db_id FROM {{recovery_area_by_type}}
    UNION ALL
    SELECT 'flashback_status', db_id FROM {{flashback_status}}
    UNION ALL
    SELECT 'component_status', db_id FROM {{component_status}}
    UNION ALL
    SELECT 'tablespace_utilization', db_id FROM {{tablespace_utilization}} WHERE con_name = 'CDB$ROOT'
    UNION ALL
    SELECT 'invalid_object_counts', db_id FROM {{invalid_object_counts}} WHERE con_name = 'CDB$ROOT'
    UNION ALL
    SELECT 'invalid_object_details', db_id FROM {{invalid_object_details}} WHERE con_name = 'CDB$ROOT'
)
SELECT section, db_id, count(*) AS row_count FROM records GROUP BY ALL
