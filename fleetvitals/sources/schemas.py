"""Schemas and keys of the telemetry tables.

Collectors use at-least-once delivery, so tables may contain duplicates. Rows with the same table
key are duplicates of each other. All timestamps are in UTC.
"""

POLL_KEY = ("db_id", "sample_ts")
SAMPLE_KEY = (*POLL_KEY, "inst_id", "sid")
SESSION_KEY = ("db_id", "inst_id", "sid", "serial_no")
CONTAINER_KEY = ("db_id", "con_name")
HISTORY = ("db_id", "dbid")
SNAPSHOT_KEY = (*HISTORY, "instance_number", "snap_id")
STATEMENT_INTERVAL_KEY = (*SNAPSHOT_KEY, "con_dbid", "sql_id", "plan_hash_value")
CATALOG_POLL_KEY = ("db_id", "polled_at")
TABLESPACE_POLL_KEY = (*CATALOG_POLL_KEY, "con_name", "tablespace_name")
REDO_THREAD_KEY = ("db_id", "thread_no")
REDO_LOG_KEY = (*REDO_THREAD_KEY, "sequence_no")
BACKUP_JOB_KEY = ("db_id", "session_recid", "session_stamp")
SCHEDULER_JOB_KEY = (*CONTAINER_KEY, "owner", "job_name")
JOB_RUN_KEY = (*CONTAINER_KEY, "log_id")

ROOT_CONTAINER = "CDB$ROOT"
ROOT_CON_ID = 1

_FILE_ARRAY_TYPE = """array<struct<file_id: int, file_name: string, status: string, autoextensible: string,
    bytes: bigint, maxbytes: bigint>>"""

SCHEMAS = {
    "session_samples": """
        db_id bigint, sample_ts timestamp_ntz, inst_id int, sid bigint, serial_no bigint,
        con_name string, saddr string, paddr string, username string, status string, wait_class string,
        event string, sql_id string, sql_child_number int, command int, program string, module string,
        machine string, osuser string, logon_time timestamp_ntz, last_call_et bigint,
        blocking_instance int, blocking_session bigint, seconds_in_wait bigint, wait_time bigint,
        shipped_at timestamp_ntz""",
    "session_resources": """
        db_id bigint, sample_ts timestamp_ntz, inst_id int, view_name string, addr string, spid string,
        sid bigint, serial_no bigint, statistic_no int, stat_value bigint, used_urec bigint,
        used_ublk bigint, tablespace_name string, segtype string, blocks bigint, qcinst_id int,
        qcsid bigint, server_set int, req_degree int, degree int""",
    "sql_cursors": """
        db_id bigint, con_name string, plan_source string, inst_id int, sql_id string, child_number int,
        plan_hash_value bigint, executions bigint, elapsed_time bigint, sql_fulltext string,
        plan_lines array<struct<line_no: int, operation: string, object_owner: string,
            object_name: string>>""",
    "awr_snapshots": """
        db_id bigint, dbid bigint, instance_number int, snap_id bigint, startup_time timestamp_ntz,
        begin_interval_time timestamp_ntz, end_interval_time timestamp_ntz,
        advisor_tasks array<struct<task_name: string, report: string>>""",
    "awr_sqlstats": """
        db_id bigint, dbid bigint, instance_number int, snap_id bigint, con_dbid bigint, sql_id string,
        plan_hash_value bigint, executions_delta bigint, rows_processed_delta bigint,
        elapsed_time_delta bigint, buffer_gets_delta bigint, shipped_at timestamp_ntz""",
    "database_polls": """
        db_id bigint, polled_at timestamp_ntz, db_name string, db_unique_name string, open_mode string,
        log_mode string, database_role string, controlfile_type string, flashback_on string,
        instances array<struct<inst_id: int, thread_no: int, instance_name: string, host_name: string,
            startup_time: timestamp_ntz, logins: string, status: string>>,
        containers array<struct<inst_id: int, con_id: int, dbid: bigint, name: string, open_mode: string,
            restricted: string, open_time: timestamp_ntz>>,
        snapshot_controls array<struct<con_id: int, snap_interval_s: bigint, retention_s: bigint>>,
        components array<struct<comp_id: string, comp_name: string, version: string, status: string,
            modified: string>>,
        stat_names array<struct<statistic_no: int, name: string>>,
        init_params array<struct<inst_id: int, name: string, value: string>>,
        param_defs array<struct<indx: int, ksppinm: string, ksppiflg: bigint>>,
        param_session array<struct<indx: int, ksppstvl: string, ksppstdf: string>>,
        param_system array<struct<indx: int, ksppstvl: string>>,
        control_files array<string>,
        redo_logs array<struct<thread_no: int, group_no: int, archived: string, status: string,
            bytes: bigint>>,
        redo_members array<struct<group_no: int, member: string>>,
        disk_groups array<struct<name: string, sector_size: int, block_size: int,
            allocation_unit_size: bigint, state: string, type: string, total_mb: bigint, free_mb: bigint>>,
        recovery_dest struct<name: string, space_limit: bigint, space_used: bigint>,
        recovery_usage array<struct<file_type: string, percent_space_used: double,
            percent_space_reclaimable: double, number_of_files: int>>,
        flashback_logs array<struct<inst_id: int, retention_target: int,
            oldest_flashback_time: timestamp_ntz, flashback_size: bigint, estimated_flashback_size: bigint>>,
        scheduler_jobs array<struct<con_name: string, owner: string, job_name: string, state: string,
            job_type: string, repeat_interval: string, schedule_name: string,
            last_start_date: timestamp_ntz, last_run_s: bigint, next_run_date: timestamp_ntz>>""",
    "tablespace_polls": f"""
        db_id bigint, polled_at timestamp_ntz, con_id int, con_name string, tablespace_name string,
        contents string, extent_management string, block_size int, data_files {_FILE_ARRAY_TYPE},
        temp_files {_FILE_ARRAY_TYPE}, free_extents array<bigint>,
        undo_extents array<struct<status: string, bytes: bigint>>,
        sort_segments array<struct<inst_id: int, used_blocks: bigint>>""",
    "archived_logs": """
        db_id bigint, thread_no int, sequence_no bigint, dest_id int, collected_at timestamp_ntz,
        first_time timestamp_ntz, completion_time timestamp_ntz, archived string, applied string,
        log_bytes bigint""",
    "backup_jobs": """
        db_id bigint, session_recid bigint, session_stamp bigint, collected_at timestamp_ntz,
        input_type string, status string, start_time timestamp_ntz, end_time timestamp_ntz,
        time_taken_display string, input_bytes bigint, output_bytes bigint,
        set_details array<struct<set_stamp: bigint, set_count: bigint, controlfile_included: string,
            backup_type: string, incremental_level: int, pieces: int>>,
        backup_sets array<struct<set_stamp: bigint, set_count: bigint, input_file_scan_only: string>>,
        output_lines array<struct<inst_id: int, line: string>>""",
    "job_runs": """
        db_id bigint, con_name string, log_id bigint, owner string, job_name string, status string,
        log_date timestamp_ntz, run_s bigint, error_no int, additional_info string""",
    "schema_objects": """
        db_id bigint, con_name string, object_id bigint, owner string, object_name string,
        partition_name string, object_type string, status string, partition_position int,
        num_rows bigint, sample_size bigint, global_stats string, stale_stats string,
        last_analyzed timestamp_ntz""",
    "host_outputs": "host_name string, captured_at timestamp_ntz, command string, output_text string",
}
