"""Small test cases with hand-calculated expected results, independent of the SQL specifications."""

import csv
from datetime import timedelta
from pathlib import Path

import pytest

from fleetvitals.loads.workload_history import WorkloadHistory
from fleetvitals.plans import (
    catalog,
    hosts,
    loads,
    overviews,
    protection,
    scheduler,
    sessions,
    statements,
)
from fleetvitals.sources.schemas import SCHEMAS
from fleetvitals.sources.tables import DailyTable
from fleetvitals.sources.telemetry import read_tables
from tests.support import (
    Stopped,
    at,
    read_files,
    collect_sorted_rows,
    stop,
    write_tables,
)

MB = 1 << 20
MICROS_PER_SECOND = 1_000_000
STATISTIC_NAME_ROWS = [
    dict(statistic_no=7, name="CPU used by this session"),
    dict(statistic_no=8, name="parse count"),
]
ROOT_CONTAINER_ROW = dict(con_id=1, dbid=10, name="CDB$ROOT")


@pytest.fixture
def fleet(tmp_path):
    """Return a function that writes rows to a data directory, duplicating them in tables that allow duplicates."""

    def write(**tables):
        unique_tables = ("sql_cursors", "schema_objects")
        return write_tables(
            tmp_path,
            {
                name: tables.get(name, []) * (1 + (name not in unique_tables))
                for name in SCHEMAS
            },
        )

    return write


def make_row_dicts(columns, *rows, **common_fields):
    return [
        common_fields | dict(zip(columns.split(), row, strict=True)) for row in rows
    ]


def test_top_cpu_sessions(spark, fleet):
    users = [
        (1, "ann", "ACTIVE"),
        (2, "bob", "ACTIVE"),
        (3, "cy", "ACTIVE"),
        (4, "SYS", "ACTIVE"),
        (5, "di", "KILLED"),
    ]
    counters = [
        (1, 7, 150),
        (2, 7, 900),
        (3, 7, 150),
        (4, 7, 9999),
        (5, 7, 9999),
        (3, 8, 9999),
    ]
    data_dir = fleet(
        session_samples=make_row_dicts(
            "sid username status", *users, paddr="P", last_call_et=100
        ),
        session_resources=[
            *make_row_dicts(
                "sid statistic_no stat_value", *counters, view_name="sesstat"
            ),
            dict(addr="P"),
        ],
        database_polls=[
            dict(stat_names=STATISTIC_NAME_ROWS),
            dict(polled_at=at(-60), stat_names=[]),
        ],
    )
    top_sessions_df = sessions.top_cpu_sessions(spark, data_dir, limit=2)
    assert collect_sorted_rows(
        top_sessions_df, "cpu_rank", "sid", "cpu_s", "active_min"
    ) == [(1, 2, 9.0, 1.67), (2, 1, 1.5, 1.67)]


def test_session_cpu_rates(spark, fleet):
    readings = [(at(0), 100), (at(1), None), (at(2), 3100), (at(3), 50), (at(4), 9000)]
    data_dir = fleet(
        session_samples=[
            dict(sample_ts=at(minute), serial_no=1 + (minute == 4))
            for minute in range(5)
        ],
        session_resources=make_row_dicts(
            "sample_ts stat_value",
            *readings,
            view_name="sesstat",
            sid=1,
            statistic_no=7,
        ),
        database_polls=[dict(stat_names=STATISTIC_NAME_ROWS)],
    )
    rates = collect_sorted_rows(
        sessions.session_cpu_rates(spark, data_dir),
        "sample_ts",
        "previous_ts",
        "cpu_s",
        "cpu_share",
    )
    assert rates == [(at(2), at(0), 30.0, 0.25), (at(3), at(2), None, None)]


def test_temp_sessions(spark, fleet):
    data_dir = fleet(
        session_samples=[dict(sid=1), dict(sid=2, status="INACTIVE")],
        session_resources=make_row_dicts(
            "segtype blocks",
            ("HASH", 16),
            ("SORT", 1280),
            view_name="sort_usage",
            addr="A1",
        ),
        database_polls=[
            dict(
                init_params=make_row_dicts(
                    "inst_id value", (1, "8192"), (2, "4096"), name="db_block_size"
                )
            )
        ],
    )
    temp_usage = collect_sorted_rows(
        sessions.temp_sessions(spark, data_dir), "sid", "segtype", "temp_mb", "username"
    )
    assert temp_usage == [(1, "HASH", 0.13, "(oracle)"), (1, "SORT", 10.0, "(oracle)")]


def test_parallel_sessions(spark, fleet):
    px_sessions = make_row_dicts(
        "sid serial_no qcinst_id",
        (1, 1, None),
        (2, 1, 1),
        (3, 1, 1),
        (4, 99, 1),
        qcsid=1,
    )
    programs = [(1, "client"), (2, "server (P003)"), (3, "P003"), (4, "server (P004)")]
    data_dir = fleet(
        session_samples=make_row_dicts(
            "sid program", *programs, username="ann", paddr="P"
        ),
        session_resources=[
            *(session | dict(view_name="px_session") for session in px_sessions),
            dict(addr="P"),
        ],
    )
    actual = collect_sorted_rows(
        sessions.parallel_sessions(spark, data_dir),
        "sid",
        "px_role",
        "qc_sid",
        "display_name",
    )
    assert actual == [
        (1, "QC", 1, "ann"),
        (2, "(Slave)", 1, " - p003"),
        (3, "(Slave)", 1, " - "),
    ]


def test_blocker_impact(spark, fleet):
    blocker_samples = make_row_dicts(
        "sample_ts status", (at(0), "ACTIVE"), (at(1), "INACTIVE"), (at(2), "INACTIVE")
    )
    waits = [
        (at(0), 1, None, 5),
        (at(1), 1, None, 65),
        (at(1), 2, 1, 9),
        (at(2), 2, None, 999),
    ]
    waiter_samples = make_row_dicts(
        "sample_ts inst_id blocking_instance seconds_in_wait",
        *waits,
        sid=2,
        blocking_session=1,
    )
    transactions = make_row_dicts(
        "sample_ts used_urec",
        (at(1), 40),
        (at(2), 999),
        view_name="transaction",
        addr="A1",
    )
    impact_df = sessions.blocker_impact(
        spark,
        fleet(
            session_samples=blocker_samples + waiter_samples,
            session_resources=transactions,
        ),
    )
    assert collect_sorted_rows(impact_df) == [
        (1, 1, 1, 1, 2, at(0), at(1), 1, 3, 2, 65, 40)
    ]


def test_standby_sync(spark, fleet):
    logs = [
        (1, 12, 1, "YES", None),
        (1, 13, 1, "NO", None),
        (1, 9, 2, None, "YES"),
        (1, 11, 2, None, "IN-MEMORY"),
    ]
    data_dir = fleet(
        database_polls=[
            dict(
                instances=[
                    dict(inst_id=n, thread_no=n, host_name=f"node{n}.lab")
                    for n in (1, 2, 3)
                ]
            )
        ],
        archived_logs=[
            log | dict(completion_time=at(log["sequence_no"]))
            for log in make_row_dicts(
                "thread_no sequence_no dest_id archived applied",
                *logs,
                (2, 5, 1, "YES", "YES"),
            )
        ],
    )
    assert collect_sorted_rows(protection.standby_sync(spark, data_dir)) == [
        (1, 1, 1, "NODE1", "DB", 12, 9, 3, at(9)),
        (1, 2, 2, "NODE2", "DB", 5, None, None, at(9)),
    ]


def test_backup_piece_counts(spark, fleet):
    backup_sets = [
        (1, "NO", "D", None, 1),
        (1, "YES", "D", 0, 2),
        (1, "NO", "I", 1, 4),
        (1, "NO", "L", None, 8),
    ]
    columns = "set_count controlfile_included backup_type incremental_level pieces"
    job = dict(
        set_details=make_row_dicts(
            columns,
            *backup_sets,
            (2, "YES", "L", None, 16),
            (3, "YES", "L", None, 32),
            set_stamp=1,
        ),
        backup_sets=make_row_dicts(
            "set_count input_file_scan_only", (1, "NO"), (2, "YES"), set_stamp=1
        ),
    )
    assert collect_sorted_rows(
        protection.backup_piece_counts(spark, fleet(backup_jobs=[job]))
    ) == [(1, 1, 1, 2, 1, 2, 4, 8)]


def test_backup_exposure(spark, fleet):
    jobs = [
        (1, "DB FULL", "COMPLETED", at(-60), at(0)),
        (2, "DB INCR", "FAILED", at(30), at(40)),
    ]
    jobs += [
        (3, "DB FULL", "FAILED", at(-90), at(5)),
        (4, "ARCHIVELOG", "COMPLETED", at(50), at(60)),
    ]
    logs = [
        (1, 1, at(0), MB),
        (2, 1, at(10), 2 * MB),
        (2, 1, None, 3 * MB),
        (3, 1, at(20), None),
        (4, 2, at(30), MB),
    ]
    data_dir = fleet(
        database_polls=[dict(db_id=1), dict(db_id=2)],
        backup_jobs=make_row_dicts(
            "session_recid input_type status start_time end_time", *jobs
        ),
        archived_logs=make_row_dicts(
            "sequence_no dest_id completion_time log_bytes", *logs
        ),
    )
    exposure = collect_sorted_rows(
        protection.backup_exposure(spark, data_dir, as_of=at(90))
    )
    assert exposure == [(1, at(0), 1.5, 1, 2, 3.0), (2, None, None, 0, 0, 0.0)]


def test_plan_regressions(spark, fleet):
    sqlstats = [
        ("q1", 1, 5, 10, 10),
        ("q1", 2, 6, 1, 2),
        ("q1", 3, 7, 1, 1),
        ("q1", 4, 7, 3, 11),
        ("q1", 5, 0, 1, 99),
    ]
    sqlstats += [("q2", 1, 5, 10, 10), ("q2", 2, 6, 10, 19)]
    columns = "sql_id snap_id plan_hash_value executions_delta elapsed_time_delta"
    data_dir = fleet(
        awr_sqlstats=make_row_dicts(
            columns, *((*row[:-1], row[-1] * MICROS_PER_SECOND) for row in sqlstats)
        )
    )
    assert collect_sorted_rows(statements.plan_regressions(spark, data_dir)) == [
        (1, 10, 10, "q1", 7, 5, 3, 3.0, 1.0, 3.0)
    ]


def test_sql_latency_anomalies(spark, fleet):
    # The median is 5.5, and the absolute deviations are 0.5, 0.5, 1.5, 1.5, 2.5, 2.5, 3.5, 4.5, 14.5 and 25.
    latencies_s = [1, 2, 3, 4, 5, 6, 7, 8, 20, 30.5]
    rows = [
        dict(
            snap_id=n,
            executions_delta=2,
            elapsed_time_delta=int(2 * s * MICROS_PER_SECOND),
        )
        for n, s in enumerate(latencies_s)
    ]
    data_dir = fleet(
        awr_sqlstats=rows + [row | dict(sql_id="too few") for row in rows[1:]]
    )
    assert collect_sorted_rows(statements.sql_latency_anomalies(spark, data_dir)) == [
        (1, 10, 10, "q1", 9, 30.5, 5.5, 2.5, 10.0)
    ]


def test_fleet_top_sql(spark, fleet):
    included_stats = [
        (1, 10, 1, "q1", 20),
        (2, 10, 1, "q1", 30),
        (1, 10, 1, "q2", 25),
        (1, 10, 1, "q3", 25),
    ]
    excluded_stats = [(1, 11, 1, "q3", 999), (1, 10, 2, "q3", 999)]
    data_dir = fleet(
        database_polls=[
            dict(db_id=db_id, containers=[ROOT_CONTAINER_ROW, dict(con_id=3, dbid=11)])
            for db_id in (1, 2)
        ],
        awr_snapshots=make_row_dicts("db_id dbid", (1, 10), (1, 11), (2, 10)),
        awr_sqlstats=make_row_dicts(
            "db_id dbid snap_id sql_id elapsed_time_delta",
            *included_stats,
            *excluded_stats,
        ),
        sql_cursors=make_row_dicts(
            "plan_hash_value sql_fulltext", (1, "b"), (2, "a" * 80), (3, None)
        ),
    )
    assert collect_sorted_rows(statements.fleet_top_sql(spark, data_dir, limit=2)) == [
        (at().date(), 1, "q1", 50, 0, 2, 50.0, "a" * 75),
        (at().date(), 2, "q2", 25, 0, 1, 25.0, None),
    ]


def test_failed_job_snapshot_context(spark, fleet):
    data_dir = fleet(
        database_polls=[dict(containers=[ROOT_CONTAINER_ROW])],
        awr_snapshots=make_row_dicts(
            "snap_id begin_interval_time end_interval_time",
            (1, at(0), at(60)),
            (2, at(90), at(120)),
        ),
        awr_sqlstats=make_row_dicts(
            "sql_id plan_hash_value elapsed_time_delta",
            ("q1", 1, 7),
            ("q2", 1, 4),
            ("q2", 2, 4),
        ),
        job_runs=[
            dict(log_id=minute, log_date=at(minute), status="FAILED")
            for minute in (60, 70, 100, 130)
        ],
    )
    context = collect_sorted_rows(
        scheduler.failed_job_snapshot_context(spark, data_dir),
        "log_id",
        "snap_id",
        "top_sql_id",
    )
    assert context == [
        (60, 1, "q2"),
        (70, None, None),
        (100, 2, None),
        (130, None, None),
    ]


def test_parameter_drift(spark, fleet):
    values_by_day = {
        0: [(1, "300"), (2, "300")],
        1: [(2, "300")],
        2: [(1, "500"), (2, "300"), (3, "500")],
    }
    polls = [
        dict(
            polled_at=at(days=day),
            init_params=make_row_dicts("inst_id value", *values, name="open_cursors"),
        )
        for day, values in values_by_day.items()
    ]
    drift = collect_sorted_rows(
        catalog.parameter_drift(spark, fleet(database_polls=polls))
    )
    assert drift == [(1, 1, "open_cursors", at(days=2), at(), "300", "500", 1)]


def test_cluster_members(spark, fleet):
    # Synthetic command output.
    text = (
        "Database instances: shop1, shop2\r\nConfigured nodes: beta, alpha ,gamma\r\n"
    )
    outputs = make_row_dicts(
        "captured_at output_text",
        (at(0), text),
        (at(1), None),
        (at(-1), text.replace("shop", "old")),
    )
    common_fields = dict(
        host_name="alpha.lab", command="srvctl config database -db SHOP"
    )
    members_df = hosts.cluster_members(
        spark, fleet(host_outputs=[output | common_fields for output in outputs])
    )
    assert collect_sorted_rows(members_df.drop("host_name")) == [
        ("SHOP", 1, "beta", "shop1", False),
        ("SHOP", 2, "alpha", "shop2", True),
        ("SHOP", 3, "gamma", None, False),
    ]


def test_mount_point_forecast(spark, fleet):
    # Synthetic command output. 10% of the filesystem is reserved, so usable capacity is only 90M.
    outputs = [
        (at(hours=12 * n), f"/dev/a 100M {40 + 5 * n}M {50 - 5 * n}M 50% /a")
        for n in range(3)
    ]
    data_dir = fleet(host_outputs=make_row_dicts("captured_at output_text", *outputs))
    forecast = collect_sorted_rows(hosts.mount_point_forecast(spark, data_dir))
    assert forecast == [
        ("alpha", "/a", 3, 50.0, 90.0, pytest.approx(10), pytest.approx(4))
    ]


def test_host_memory_usage(spark, fleet):
    # Synthetic command output.
    outputs = [
        (at(0), " total used free\r\nMem: 2.0Mi 512K 12B\r\nSwap: 0B 0 -\r\n"),
        (at(1), "error"),
        (at(2), None),
    ]
    data_dir = fleet(
        host_outputs=make_row_dicts(
            "captured_at output_text", *outputs, command="free -h"
        )
    )
    assert collect_sorted_rows(hosts.host_memory_usage(spark, data_dir)) == [
        ("alpha", at(0), 2.0 * MB, 0.5 * MB, 12.0, 25.0, 0.0, 0.0, None, None, False),
        ("alpha", at(1), *[None] * 8, True),
    ]


def test_scheduler_missed_runs(spark, fleet, tmp_path):
    job = dict(con_name="APP", owner="SHOP", job_name="SYNC")
    hourly_job = job | dict(
        state="SCHEDULED", repeat_interval="FREQ=HOURLY", next_run_date=at(-30)
    )
    yearly_job = hourly_job | dict(job_name="OTHER", repeat_interval="FREQ=YEARLY")
    # Schedule slots start at minutes 30, 90 and 150; the job is disabled as of the second poll.
    polls = make_row_dicts(
        "polled_at scheduler_jobs",
        (at(0), [hourly_job, yearly_job]),
        (at(210), [job | dict(state="DISABLED")]),
    )
    data_dir = fleet(
        database_polls=polls,
        job_runs=[job | dict(log_id=n, log_date=at(n)) for n in (29, 90, 210)],
    )
    missed_df = scheduler.scheduler_missed_runs(
        spark, data_dir, f"{tmp_path}/out", as_of=at(600)
    )
    assert collect_sorted_rows(missed_df) == [
        (1, "APP", "SHOP", "SYNC", 3, 2, at(30), at(150))
    ]
    unchecked_df = spark.read.csv(f"{tmp_path}/out/Unchecked/*", sep="|", header=True)
    assert collect_sorted_rows(unchecked_df, "job_name", "repeat_interval") == [
        ("OTHER", "FREQ=YEARLY")
    ]


def test_advisor_recurring_findings(spark, fleet, tmp_path):
    # Synthetic advisor reports.
    finding = "Statement 0123456789abc is slow"

    def make_snapshot(db_id, snap_id, *sections):
        report = "\n".join(
            f"Finding 1 ({pct}% of activity)\r\n  {finding}\n{advice}"
            for pct, advice in sections
        )
        return dict(
            db_id=db_id,
            snap_id=snap_id,
            advisor_tasks=[dict(task_name="T", report=report)],
        )

    statements.advisor_recurring_findings(
        spark, fleet(awr_snapshots=[make_snapshot(2, 1, (5, ""))]), f"{tmp_path}/out"
    )
    data_dir = fleet(
        awr_snapshots=[
            make_snapshot(1, 3, (10, "Advice: tune"), (10, "")),
            make_snapshot(1, 8, (40, "Advice: index")),
        ]
    )
    assert collect_sorted_rows(
        statements.advisor_recurring_findings(spark, data_dir, f"{tmp_path}/out")
    ) == [
        (1, 10, finding, "0123456789abc", "index", 3, 2, 3, 8, 20.0, 40, 2),
        (2, 10, finding, "0123456789abc", None, 1, 1, 1, 1, 5.0, 5, 2),
    ]


def test_container_daily_usage_merges_late_arriving_rows(spark, fleet, tmp_path):
    file_sizes = [
        (at(0), [dict(bytes=9 * MB)]),
        (at(1), [dict(bytes=2 * MB), dict(bytes=None)]),
    ]
    data_dir = fleet(
        database_polls=[
            dict(containers=[ROOT_CONTAINER_ROW, dict(con_id=3, dbid=11, name="APP")])
        ],
        awr_snapshots=[dict(dbid=10), dict(dbid=11)],
        awr_sqlstats=make_row_dicts(
            "dbid con_dbid elapsed_time_delta",
            (10, 11, 30),
            (10, 12, 10),
            (11, 11, 999),
        ),
        session_samples=[dict(con_name="APP", wait_class="Commit")],
        tablespace_polls=make_row_dicts("polled_at data_files", *file_sizes),
    )
    loads.container_daily_usage(spark, data_dir, f"{tmp_path}/out")
    late_tables = {name: [] for name in SCHEMAS} | {"job_runs": [dict(run_s=7)]}
    late_tables["awr_sqlstats"] = [
        dict(con_dbid=11, sql_id="q2", elapsed_time_delta=10)
    ]
    for input_dir in (write_tables(tmp_path / "late alone", late_tables), data_dir):
        assert collect_sorted_rows(
            loads.container_daily_usage(spark, input_dir, f"{tmp_path}/out", since=at())
        ) == [
            (1, at().date(), "APP", 40, 0, 1, 7, 2.0, 80.0),
            (1, at().date(), None, 10, 0, 0, 0, None, 20.0),
        ]


def test_container_daily_usage_reads_only_new_files_and_rewrites_only_affected_partitions(
    spark, fleet, tmp_path, monkeypatch
):
    def run_incremental_load(**late_tables):
        existing_partitions = set(tmp_path.glob("out/usage/batch=*/usage_date=*"))
        rows = collect_sorted_rows(
            loads.container_daily_usage(
                spark, write_tables(Path(data_dir), late_tables), f"{tmp_path}/out"
            )
        )
        new_partitions = (
            set(tmp_path.glob("out/usage/batch=*/usage_date=*")) - existing_partitions
        )
        return sorted(int(partition.name[-2:]) for partition in new_partitions), [
            (row[2], row[3], row[6]) for row in rows
        ]

    data_dir = fleet(
        database_polls=[dict(containers=[ROOT_CONTAINER_ROW])],
        awr_snapshots=[
            dict(snap_id=day, begin_interval_time=at(days=day)) for day in (0, 1)
        ],
        job_runs=[
            dict(log_id=day, log_date=at(days=day), run_s=1) for day in (0, 1, 2)
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(DailyTable, "replace_days", stop)
        run_incremental_load()
    unchanged_row = ("APP", 0, 1)
    assert run_incremental_load() == ([10, 11, 12], [unchanged_row] * 3)
    late_sqlstat = dict(snap_id=1, con_dbid=11, elapsed_time_delta=5)
    assert run_incremental_load(awr_sqlstats=[late_sqlstat]) == (
        [11],
        [unchanged_row, unchanged_row, (None, 5, 0), unchanged_row],
    )
    late_container_poll = dict(
        polled_at=at(1),
        containers=[ROOT_CONTAINER_ROW, dict(con_id=3, dbid=11, name="APP")],
    )
    assert run_incremental_load(database_polls=[late_container_poll]) == (
        [10, 11],
        [unchanged_row, ("APP", 5, 1), unchanged_row],
    )
    files_before = read_files(tmp_path / "out")
    assert (
        run_incremental_load()[0] == [] and read_files(tmp_path / "out") == files_before
    )


def test_interrupted_purge_completes_on_next_run(spark, fleet, tmp_path, monkeypatch):
    snapshot_control = dict(
        con_id=1, retention_s=int(timedelta(days=2).total_seconds())
    )
    data_dir = fleet(
        database_polls=[
            dict(containers=[ROOT_CONTAINER_ROW], snapshot_controls=[snapshot_control])
        ],
        awr_snapshots=[
            dict(dbid=d, snap_id=n, end_interval_time=at(days=n))
            for d in (10, 11)
            for n in (1, 3, 4)
        ],
        awr_sqlstats=[dict(snap_id=n) for n in range(1, 6)],
    )
    polls_df, *awr_dfs = read_tables(
        spark, data_dir, "database_polls", "awr_snapshots", "awr_sqlstats"
    )
    history = WorkloadHistory(spark, f"{tmp_path}/out")
    history.add(polls_df, *awr_dfs)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(history.snapshots, "replace_days", stop)
        history.purge(at(days=4))
    assert (history.snapshots.read().count(), history.sqlstats.read().count()) == (6, 4)
    purge_summary_df = loads.history_retention_purge(
        spark, data_dir, f"{tmp_path}/out", as_of=at(days=6)
    )
    assert collect_sorted_rows(purge_summary_df) == [
        (1, 10, 172_800, 3, 2, 1, 3, 2),
        (1, 11, None, None, 0, 3, 0, 0),
    ]
    assert collect_sorted_rows(history.sqlstats.read(), "snap_id") == [(4,), (5,)]
    assert len(history.snapshots.superseded_folders()) == 2

    files_before = read_files(tmp_path / "out")
    assert collect_sorted_rows(
        loads.purge_stored_history(spark, f"{tmp_path}/out", at(days=6))
    ) == [(1, 10, 3)]
    assert collect_sorted_rows(
        loads.history_retention_purge(spark, data_dir, f"{tmp_path}/out", as_of=at())
    ) == collect_sorted_rows(purge_summary_df)
    assert read_files(tmp_path / "out") == files_before
    assert collect_sorted_rows(
        loads.purge_stored_history(spark, f"{tmp_path}/out", at(days=7))
    ) == [(1, 10, 4)]
    assert collect_sorted_rows(history.sqlstats.read(), "snap_id") == [(5,)]
    with pytest.raises(ValueError, match="no workload history"):
        loads.purge_stored_history(spark, data_dir, at(days=7))


def test_restore_plan_lists_ordered_backups_and_missing_logs(spark, fleet, tmp_path):
    def make_job(db_id, session_recid, input_type, start_minute, level=1, **overrides):
        base_fields = dict(
            input_type=input_type,
            status="COMPLETED",
            start_time=at(start_minute),
            end_time=at(start_minute + 5),
        )
        return dict(
            db_id=db_id,
            session_recid=session_recid,
            set_details=[dict(incremental_level=level)],
            **base_fields | overrides,
        )

    jobs = [
        *(
            make_job(1, 1, "DB FULL", 0),
            make_job(1, 2, "DB INCR", 0, level=0),
            make_job(1, 4, "DB INCR", 10),
        ),
        *(
            make_job(1, 3, "DB INCR", 20),
            make_job(1, 5, "DB INCR", 58),
            make_job(1, 6, "DB FULL", 30),
        ),
        make_job(1, 6, "DB FULL", 30, status="FAILED", collected_at=at(99)),
        *(
            make_job(2, 1, "DB FULL", 0),
            make_job(2, 2, "DB INCR", 10),
            make_job(3, 1, "DB FULL", 55),
            make_job(4, 1, "DB INCR", 0),
        ),
    ]
    logs = [
        (1, 1, 7, at(9), "YES"),
        (1, 1, 8, at(20), "YES"),
        (1, 1, 11, at(40), "YES"),
        (1, 1, 12, at(60), "NO"),
    ]
    logs += [
        (1, 2, 5, at(30), "YES"),
        (1, 2, 6, at(61), "NO"),
        (2, 1, 1, at(-5), "YES"),
        (3, 1, 1, at(70), "YES"),
    ]
    data_dir = fleet(
        database_polls=[dict(db_id=db_id) for db_id in (1, 2, 3, 4)],
        backup_jobs=jobs * 2,
        archived_logs=make_row_dicts(
            "db_id thread_no sequence_no first_time archived", *logs
        )
        * 2,
    )
    assert collect_sorted_rows(
        protection.restore_readiness(spark, data_dir, f"{tmp_path}/out", target=at(60))
    ) == [
        (1, at(0), 3, at(20), 6, 3, "redo_gap"),
        (2, at(0), 1, at(0), 1, 0, "ready"),
        (3, at(55), 1, at(55), 0, 0, "no_redo"),
        (4, None, 0, None, 0, 0, "no_backup"),
    ]

    def read_plan_csv(name, num_columns):
        records = (
            (tmp_path / "out" / name / "part-00000.csv").read_text().splitlines()[1:]
        )
        return sorted(" ".join(record.split("|")[:num_columns]) for record in records)

    assert read_plan_csv("backups", 3) == ["1 1 2", "1 2 4", "1 3 3", "2 1 1", "3 1 1"]
    assert read_plan_csv("needed_logs", 4) == ["1 1 8 12", "1 2 5 5", "2 1 1 1"]
    assert read_plan_csv("missing_logs", 4) == ["1 1 12 12", "1 1 9 10"]


def test_current_session_screens_show_latest_poll_and_overwrite_previous_output(
    spark, fleet, tmp_path
):
    def read_blocked_sessions():
        (path,) = (tmp_path / "out" / "blocking_sessions").iterdir()
        with path.open(newline="", encoding="utf-8") as file:
            return [
                (row["sid"], row["module"])
                for row in csv.DictReader(file, delimiter="|")
            ]

    def run_screens(data_dir, **filters):
        sessions_df = overviews.current_session_screens(
            spark, data_dir, f"{tmp_path}/out", as_of=at(3), **filters
        )
        return collect_sorted_rows(
            sessions_df, "sid", "age_s", "waiters", "is_working", "undo_records"
        )

    waiter = dict(
        sid=2,
        saddr="A2",
        blocking_session=1,
        username="ann",
        wait_class="Commit",
        module=' a|"b"\nc ',
    )
    blocker_samples = [
        dict(sample_ts=at(minute), con_name="APP") for minute in (0, 1, 9)
    ]
    transactions = (at(0), 99), (at(1), 3), (at(1), 4)
    data_dir = fleet(
        session_samples=[*blocker_samples, waiter | dict(sample_ts=at(1))],
        session_resources=make_row_dicts(
            "sample_ts used_urec", *transactions, view_name="transaction", addr="A1"
        ),
    )
    assert run_screens(data_dir) == [(1, 120.0, 1, False, 7), (2, 120.0, 0, True, None)]
    assert read_blocked_sessions() == [("2", ' a|"b"\nc ')]
    assert run_screens(fleet(session_samples=[dict(sample_ts=at(2))])) == [
        (1, 60.0, 0, False, None)
    ]
    assert read_blocked_sessions() == []
    assert run_screens(data_dir, since=at(0), container="app") == [
        (1, 180.0, 0, False, 99),
        (1, 120.0, 1, False, 7),
    ]
