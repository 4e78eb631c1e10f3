"""Test operators against hand-computed results, including arguments that the built-in jobs leave at their defaults."""

from datetime import timedelta

import pytest
from fleetvitals.operators.hosts import mounts
from fleetvitals.operators.scheduler import runs
from fleetvitals.operators.sessions import activity, blocking
from fleetvitals.operators.statements import history, snapshots
from tests.support import at, collect_sorted_rows, table

MB = 1 << 20


def test_concatenates_program_and_module_when_either_is_null(spark):
    clients = [("app", None), (None, "mod"), (None, None), ("p" * 30, "m" * 30)]
    rows = (
        dict(sid=n, username="u", wait_class="Commit", program=p, module=m)
        for n, (p, m) in enumerate(clients)
    )
    actual = collect_sorted_rows(
        activity.active_sessions(table(spark, "session_samples", *rows)),
        "sid",
        "program",
    )
    assert actual == [(0, "app"), (1, "mod"), (2, None), (3, "p" * 30 + "m" * 5)]


def test_detects_deadlock_across_instances(spark):
    waits = [
        (2, 5, 1, 9),
        (1, 9, None, 10),
        (1, 10, 2, 5),
        (1, 3, 2, 5),
        (1, 4, None, 3),
        (1, 7, None, 99),
    ]
    columns = ("inst_id", "sid", "blocking_instance", "blocking_session")
    samples = table(
        spark,
        "session_samples",
        *(dict(zip(columns, wait, strict=True)) for wait in waits)
    )
    assert collect_sorted_rows(blocking.find_deadlock_cycles(samples)) == [
        (1, at(), 1, 9, 3, "1:9>1:10>2:5", 2)
    ]


def test_history_filters_by_sql_id_and_returns_no_rows_for_empty_id(spark):
    sqlstats = table(
        spark,
        "awr_sqlstats",
        *(dict(sql_id=sql_id, executions_delta=2) for sql_id in ("q1", "q2", ""))
    )
    snapshots_df = table(spark, "awr_snapshots", dict(dbid=10), dict(dbid=11))
    assert collect_sorted_rows(
        history.sql_exec_history(sqlstats, snapshots_df, "q2"), "sql_id"
    ) == [("q2",)]
    assert (
        collect_sorted_rows(history.sql_exec_history(sqlstats, snapshots_df, "")) == []
    )


def test_schedule_with_custom_interval_resolves_to_snapshots(spark):
    end_times = {7: at(-0.01), 8: at(60), 9: at(120)}
    snapshots_df = table(
        spark,
        "awr_snapshots",
        *(dict(snap_id=n, end_interval_time=end) for n, end in end_times.items())
    )
    ranges = snapshots.resolve_report_ranges(
        snapshots_df, at(-45), at(150), every=timedelta(minutes=45)
    )
    assert collect_sorted_rows(
        ranges, "requested_at", "begin_snap", "outcome", "label"
    ) == [
        (at(-45), 7, "ok", "250310_0759_0900"),
        (at(0), 8, "ok", "250310_0900_1000"),
        (at(45), 8, "ok", "250310_0900_1000"),
        (at(90), 9, "end_missing", None),
        (at(135), None, "no_snapshot", None),
    ]


def test_mount_alert_threshold_is_inclusive(spark):
    # Synthetic output of the `df` command.
    listing = "Filesystem Size Used Avail Use% Mounted on\na 1G 1G 0 79% /a\nb 1G 1G 0 80% /b c\ntmpfs 1G 1G 0 99% /t"
    outputs = table(spark, "host_outputs", dict(output_text=listing))
    assert collect_sorted_rows(mounts.mount_point_alerts(outputs), "message") == [
        ('Mount point :"/b c is (80%) utilized" on alpha as on 2025-03-10 08:00:00',)
    ]
    assert collect_sorted_rows(
        mounts.mount_point_alerts(outputs, threshold=79), "mounted_on"
    ) == [("/a",), ("/b c",)]


def test_any_non_failure_ends_streak_but_only_success_counts_as_recovery(spark):
    statuses = ["FAILED", "FAILED", None, "FAILED", "SUCCEEDED", "FAILED"]
    runs_df = table(
        spark,
        "job_runs",
        *(dict(log_id=n, log_date=at(40 * n), status=s) for n, s in enumerate(statuses))
    )
    streaks = collect_sorted_rows(
        runs.find_failure_streaks(runs_df), "first_log_id", "failures", "recovered_at"
    )
    assert streaks == [(0, 2, at(160)), (3, 1, at(160)), (5, 1, None)]
