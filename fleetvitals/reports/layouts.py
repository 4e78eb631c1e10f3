"""Title, sort order, grouping and column formats for each menu screen."""

from fleetvitals.functions.pictures import INTEGER_FORMAT
from fleetvitals.reports.printing import DURATION_FORMAT, Layout
from fleetvitals.sources.schemas import CONTAINER_KEY, HISTORY

_DATABASE_KEY = ("db_id",)
_SESSION_POLL_KEY = (*CONTAINER_KEY, "sample_ts")
_STORAGE_POLL_KEY = (*CONTAINER_KEY, "polled_at")
_HOST_LISTING_KEY = ("host_name", "captured_at")
_INSTANCE_KEY = ("inst_id",)

# Format masks shared by several screens.
_MEGABYTES_FORMAT = "99,999,999.99"
_PLAIN_MEGABYTES_FORMAT = "999999999.99"
_LOGON_FORMAT = "DDMON HH24:MI"
_RUN_TIME_FORMAT = "DD-MON-YY HH24:MI"
_EXACT_TIME_FORMAT = "DD-MON-YYYY HH24:MI:SS"


def _assign_format(format_mask: str, *columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, format_mask)


def _build_session_layout(
    title: str, *order_by: str, brief: tuple[str, ...] = (), **formats: str
) -> Layout:
    """Build a layout with one listing per poll and container, grouped by instance."""
    return Layout(
        title,
        _SESSION_POLL_KEY,
        (*_INSTANCE_KEY, *order_by),
        _INSTANCE_KEY,
        formats,
        brief,
    )


LAYOUTS = {
    "active_sessions": _build_session_layout(
        "Active sessions",
        "sid",
        brief=("inst_id", "username", "sid", "logon_time", "last_call_min"),
        logon_time="DDMon HH24:MI",
        last_call_min=INTEGER_FORMAT,
    ),
    "blocking_sessions": _build_session_layout(
        "Blocked sessions", "sid", logon_time=_LOGON_FORMAT
    ),
    "wait_state": _build_session_layout("Waits", "event"),
    "top_cpu_sessions": _build_session_layout(
        "Sessions by CPU time",
        "cpu_rank",
        logon_time="DD-MON HH24:MI",
        cpu_s="999999",
        active_min="99999",
    ),
    "temp_sessions": _build_session_layout(
        "Sessions with temporary space", "-temp_mb", logon_time=_LOGON_FORMAT
    ),
    "undo_sessions": _build_session_layout(
        "Sessions with undo", "sid", logon_time=_LOGON_FORMAT
    ),
    "high_elapsed_sql": _build_session_layout(
        "Statements by elapsed time",
        "list_rank",
        logon_time=_LOGON_FORMAT,
        active_min="9999",
        elapsed_s="99999999",
        elapsed_s_per_exec="9999999",
    ),
    "parallel_sessions": Layout(
        "Parallel sessions",
        _SESSION_POLL_KEY,
        ("qc_sid", "-px_role", "-server_set"),
        _INSTANCE_KEY,
        {"logon_time": _LOGON_FORMAT},
    ),
    "plan_lookup": Layout(
        "Plans",
        (*CONTAINER_KEY, "sql_id"),
        ("plan_hash_value", "line_no"),
        ("plan_hash_value",),
    ),
    "sql_exec_history": Layout(
        "Execution history",
        (*HISTORY, "sql_id"),
        ("snap_id", "instance_number"),
        pictures={
            "executions": "999,999,999",
            "avg_elapsed_s": "999,999.999",
            "avg_logical_reads": "999,999,999.9",
        },
    ),
    "table_statistics": Layout(
        "Table statistics",
        (*CONTAINER_KEY, "table_name"),
        ("list_rank",),
        pictures={"last_analyzed": "DDMONYYYY HH24:MI"},
    ),
    "hidden_parameters": Layout("Hidden parameters", _DATABASE_KEY, ("param_name",)),
    "invalid_object_counts": Layout(
        "Invalid objects by owner", CONTAINER_KEY, ("is_total", "owner", "object_type")
    ),
    "invalid_object_details": Layout(
        "Invalid objects", CONTAINER_KEY, ("owner", "object_type", "object_name")
    ),
    "component_status": Layout(
        "Components",
        _DATABASE_KEY,
        ("comp_id",),
        pictures={"modified_at": _EXACT_TIME_FORMAT},
    ),
    "database_overview": Layout(
        "Instances", (*_DATABASE_KEY, "polled_at"), ("instance_name",)
    ),
    "container_status": Layout(
        "Containers",
        _DATABASE_KEY,
        ("con_id", "inst_id"),
        ("con_name", "dbid"),
        {"open_time": "DD-MON-YYYY HH24:MI", "uptime_s": DURATION_FORMAT},
    ),
    "container_list": Layout("Containers to choose from", _DATABASE_KEY, ("con_id",)),
    "snapshot_settings": Layout(
        "Snapshot settings",
        _DATABASE_KEY,
        ("con_id",),
        pictures=_assign_format(DURATION_FORMAT, "snap_interval_s", "retention_s"),
    ),
    "tablespace_utilization": Layout(
        "Tablespaces",
        _STORAGE_POLL_KEY,
        ("-used_pct_of_max", "tablespace_name"),
        pictures={
            "allocated_mb": {
                "is_temporary": "99,999,990.99",
                "true": _MEGABYTES_FORMAT,
            },
            **_assign_format(_MEGABYTES_FORMAT, "used_mb", "free_mb", "max_mb"),
            "used_pct": "999.00",
            "used_pct_of_max": {"is_temporary": "999.99", "true": "990.99"},
        },
        brief=(
            "tablespace_name",
            "allocated_mb",
            "used_mb",
            "free_mb",
            "used_pct",
            "max_mb",
            "used_pct_of_max",
        ),
    ),
    "temp_usage": Layout(
        "Temporary space",
        _STORAGE_POLL_KEY,
        pictures=_assign_format(
            _PLAIN_MEGABYTES_FORMAT, "total_mb", "used_mb", "free_mb"
        ),
    ),
    "undo_usage": Layout(
        "Undo",
        _STORAGE_POLL_KEY,
        pictures=_assign_format(
            _PLAIN_MEGABYTES_FORMAT, "size_mb", "used_mb", "free_mb"
        ),
    ),
    "disk_group_usage": Layout(
        "Disk groups",
        _DATABASE_KEY,
        ("is_total", "group_name"),
        pictures={
            **_assign_format("999,999,999", "total_mb", "used_mb", "free_mb"),
            "pct_used": "999.99",
        },
    ),
    "control_file_list": Layout("Control files", _DATABASE_KEY, ("file_name",)),
    "redo_log_layout": Layout(
        "Redo logs",
        _DATABASE_KEY,
        ("thread_no", "group_no"),
        ("thread_no",),
        {"size_mb": "99999"},
    ),
    "data_file_layout": Layout(
        "Database files",
        _DATABASE_KEY,
        ("con_id", "tablespace_name", "file_id"),
        pictures={"size_mb": "999999999"},
    ),
    "mount_point_usage": Layout(
        "File systems",
        _HOST_LISTING_KEY,
        ("mounted_on",),
        pictures=_assign_format(
            "999,999,999,999,999,999", "size_bytes", "used_bytes", "avail_bytes"
        ),
    ),
    "mount_point_alerts": Layout(
        "Nearly full file systems", _HOST_LISTING_KEY, ("-use_pct", "mounted_on")
    ),
    "host_overview": Layout("Host", ("host_name",)),
    "database_inventory": Layout(
        "Registered databases", _HOST_LISTING_KEY, ("entry_name",)
    ),
    "cluster_members": Layout(
        "Cluster members", ("host_name", "db_unique_name"), ("node_position",)
    ),
    "backup_status": Layout(
        "Backup status",
        _DATABASE_KEY,
        ("start_time",),
        pictures={"output_mb": "99999999999"},
    ),
    "backup_report": Layout(
        "Backups",
        _DATABASE_KEY,
        ("start_time",),
        pictures={
            "output_mb": "99999999999",
            **_assign_format(
                "9,999",
                "cf_pieces",
                "df_pieces",
                "i0_pieces",
                "i1_pieces",
                "log_pieces",
            ),
        },
    ),
    "standby_sync": Layout(
        "Standby",
        _DATABASE_KEY,
        _INSTANCE_KEY,
        pictures={"applied_time": "DD-MON/HH24:MI"},
    ),
    "archive_hourly": Layout(
        "Log switches",
        _DATABASE_KEY,
        ("switch_date", "thread_no"),
        ("switch_date", "weekday"),
    ),
    "recovery_area_usage": Layout(
        "Recovery area",
        _DATABASE_KEY,
        pictures=_assign_format("999,999,999", "size_mb", "used_mb"),
    ),
    "recovery_area_by_type": Layout(
        "Recovery area by file type", _DATABASE_KEY, ("file_type",)
    ),
    "flashback_status": Layout(
        "Flashback",
        _DATABASE_KEY,
        _INSTANCE_KEY,
        pictures={"oldest_flashback_time": _EXACT_TIME_FORMAT},
    ),
    "scheduler_job_status": Layout(
        "Scheduler jobs",
        CONTAINER_KEY,
        ("last_start_date",),
        pictures={
            **_assign_format(_RUN_TIME_FORMAT, "last_start_date", "next_run_date"),
            "last_run_s": DURATION_FORMAT,
        },
    ),
    "failed_job_runs": Layout(
        "Failed scheduler runs",
        CONTAINER_KEY,
        ("log_date", "log_id"),
        pictures={"log_date": _RUN_TIME_FORMAT, "run_s": DURATION_FORMAT},
        brief=("job_name", "log_date", "run_s", "error_no"),
    ),
}
