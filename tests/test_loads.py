"""Test that loads produce the same tables regardless of input batching, duplicates or interruptions."""

import json
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetvitals.loads.arrivals import Arrivals
from fleetvitals.loads.backup_register import BackupJobStore
from fleetvitals.loads.catalog_import import CatalogImporter
from fleetvitals.loads.session_lake import SessionLake
from fleetvitals.loads.spool_import import SpoolImporter
from fleetvitals.loads.state_history import StateHistory
from fleetvitals.loads.statement_summary import StatementSummary
from fleetvitals.plans import loads
from fleetvitals.sources import files
from fleetvitals.sources.telemetry import read_table
from fleetvitals.specifications import load_specification
from tests.support import (
    Stopped,
    assert_matches_sql,
    at,
    read_files,
    collect_sorted_rows,
    stop,
    table,
    write_tables,
)

LOADS = {
    loads.session_lake_load: "session_samples",
    loads.awr_history_merge: "awr_sqlstats",
    loads.backup_jobs_upsert: "backup_jobs",
    loads.database_state_history: "database_polls",
}


@pytest.mark.parametrize("load", LOADS)
def test_interrupted_load_resumes_ingests_new_input_and_is_idempotent(
    spark, odd_rows, tmp_path, monkeypatch, load
):
    table_name = LOADS[load]
    output_dir = tmp_path / "stored"
    data_dir = write_tables(
        tmp_path,
        {
            table_name: odd_rows[table_name][::2],
            "awr_snapshots": odd_rows["awr_snapshots"],
        },
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        # Crash after the first batch is written but before its progress is recorded.
        patch.setattr(files, "make_marker", stop)
        patch.setattr(Arrivals, "record", stop)
        load(spark, data_dir, str(output_dir))
    load(spark, data_dir, str(output_dir))
    write_tables(tmp_path, {table_name: odd_rows[table_name][1::2]})
    assert_matches_sql(
        load(spark, data_dir, str(output_dir)),
        data_dir,
        load_specification(load.__name__),
    )
    files_before = read_files(output_dir)
    load(spark, data_dir, str(output_dir))
    assert read_files(output_dir) == files_before


def test_session_lake_stores_every_sample_once_and_unchanged(spark, odd_data, tmp_path):
    samples_df = read_table(spark, odd_data, "session_samples")
    lake = SessionLake(spark, str(tmp_path))
    lake.load(samples_df.filter(F.dayofmonth("shipped_at") >= 8))
    lake.load(samples_df.filter(F.dayofmonth("shipped_at") <= 8))
    valid_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("samples", "quarantine")
    )
    stored_df = valid_df.unionByName(quarantined_df, allowMissingColumns=True)
    assert collect_sorted_rows(stored_df, *samples_df.columns) == collect_sorted_rows(
        samples_df.distinct()
    )
    assert stored_df.filter("sample_date != to_date(sample_ts)").isEmpty()
    reasons = collect_sorted_rows(quarantined_df.select("reason").distinct())
    assert reasons == [
        ("half_blocker",),
        ("logon_after_sample",),
        ("negative_seconds",),
    ]


def test_quarantined_history_is_merged_once_its_snapshot_arrives(spark, tmp_path):
    store = StatementSummary(spark, str(tmp_path))
    sqlstats_df = table(
        spark,
        "awr_sqlstats",
        dict(snap_id=1, executions_delta=1),
        dict(snap_id=2, executions_delta=10),
    )
    store.catch_up(sqlstats_df, table(spark, "awr_snapshots", dict(snap_id=1)))
    assert collect_sorted_rows(store.summary.read(), "executions") == [(1,)]
    assert collect_sorted_rows(store.quarantine.read(), "snap_id") == [(2,)]
    snapshots_df = table(spark, "awr_snapshots", dict(snap_id=1), dict(snap_id=2))
    store.catch_up(sqlstats_df, snapshots_df)
    assert collect_sorted_rows(store.summary.read(), "executions") == [(11,)]
    assert collect_sorted_rows(store.quarantine.read()) == []
    duplicate_df = sqlstats_df.filter("snap_id = 1")
    store.catch_up(duplicate_df, snapshots_df)
    assert collect_sorted_rows(store.summary.read(), "executions") == [(11,)]


@pytest.mark.parametrize("parts", [("ab", "c", "de"), ("de", "ec", "de", "b", "a")])
def test_summary_is_independent_of_how_a_delivery_is_split(
    spark, tmp_path, monkeypatch, parts
):
    def load_statements(sql_ids):
        rows = (
            dict(sql_id=sql_id, snap_id=snap_id, executions_delta=3)
            for sql_id in sql_ids
            for snap_id in (1, 1, 2)
        )
        store.catch_up(
            table(spark, "awr_sqlstats", *rows),
            table(spark, "awr_snapshots", dict(snap_id=1)),
        )

    store = StatementSummary(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(store.quarantine, "replace_days", stop)
        load_statements(parts[1])
    for part in parts:
        load_statements(part)
    assert collect_sorted_rows(
        store.summary.read(), "sql_id", "source_rows", "executions"
    ) == [(sql_id, 1, 3) for sql_id in "abcde"]
    assert collect_sorted_rows(store.quarantine.read(), "sql_id", "snap_id") == [
        (sql_id, 2) for sql_id in "abcde"
    ]
    store.catch_up(
        table(spark, "awr_sqlstats"), table(spark, "awr_snapshots", dict(snap_id=2))
    )
    assert (
        collect_sorted_rows(store.summary.read(), "executions") == [(6,)] * 5
        and store.quarantine.read().isEmpty()
    )


def test_file_tracker_reads_only_new_or_replaced_files(spark, tmp_path):
    def load_and_count_batch_rows():
        batches = []
        Arrivals(spark, str(tmp_path), "session_samples", f"{tmp_path}/lake").load(
            batches.append, per_step=2
        )
        return [batch_df.count() for batch_df in batches]

    for sid in range(3):
        write_tables(tmp_path, {"session_samples": [dict(sid=sid)]})
    assert (load_and_count_batch_rows(), load_and_count_batch_rows()) == ([2, 1], [])
    all_samples = pq.read_table(tmp_path / "session_samples.parquet")
    for row_count in (2, 3):
        pq.write_table(
            all_samples[:row_count],
            tmp_path / "session_samples.parquet" / "late [1] 100%.parquet",
        )
        assert load_and_count_batch_rows() == [row_count]


def test_crash_between_row_and_summary_writes_does_not_double_count(
    spark, tmp_path, monkeypatch
):
    store = StatementSummary(spark, str(tmp_path))
    rows = (
        dict(plan_hash_value=day, executions_delta=1, shipped_at=at(days=day))
        for day in (0, 1)
    )
    inputs = table(spark, "awr_sqlstats", *rows), table(spark, "awr_snapshots", {})
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(store.summary, "replace_days", stop)
        store.catch_up(*inputs, deliveries_per_step=1)
    store.catch_up(*inputs, deliveries_per_step=1)
    assert collect_sorted_rows(
        store.summary.read(), "executions", "last_shipped_at"
    ) == [(2, at(days=1))]


def test_backup_upsert_does_not_overwrite_newer_version_with_older(spark, tmp_path):
    store = BackupJobStore(spark, str(tmp_path))
    latest_version = dict(
        collected_at=at(days=1),
        status="COMPLETED",
        output_lines=[dict(inst_id=2, line="done")],
    )
    for version in (
        latest_version,
        dict(status="RUNNING", output_bytes=5),
        latest_version,
    ):
        store.upsert(table(spark, "backup_jobs", version))
    stored_rows = collect_sorted_rows(
        store.jobs.read(),
        "first_collected_at",
        "status",
        "output_bytes",
        "output_lines.line",
    )
    assert stored_rows == [(at(), "COMPLETED", None, ["done"])]
    assert spark.read.parquet(f"{tmp_path}/jobs/batch=2").isEmpty()


def test_late_poll_splits_existing_validity_period(spark, tmp_path):
    history = StateHistory(spark, str(tmp_path))
    history.load(
        table(
            spark,
            "database_polls",
            *(dict(polled_at=at(days=n), open_mode="OPEN") for n in (0, 1, 3)),
        )
    )
    history.load(table(spark, "database_polls", dict(polled_at=at(days=2))))
    assert collect_sorted_rows(
        history.periods.read(),
        "version",
        "valid_from",
        "valid_to",
        "open_mode",
        "polls",
    ) == [
        (1, at(), at(days=2), "OPEN", 2),
        (2, at(days=2), at(days=3), None, 1),
        (3, at(days=3), None, "OPEN", 1),
    ]


# Synthetic spool output with three deliberately malformed lines.
SPOOL = """
     DB_ID|CON_NAME|LOG_ID|JOB_NAME|STATUS|LOG_DATE         |RUN_DURATION |ERROR#|ADDITIONAL_INFO
----------|--------|------|--------|------|-----------------|-------------|------|---------------
         1|APP     |     7|Größe   |FAILED|09-MAR-2025 02:05|+1000 01:02:03|   42| a | b
         1|APP     |     8|        |      |09-mar-2025 14:05|-000 00:00:05|      |
         1|APP     |     8|        |      |09-mar-2025 14:05|-000 00:00:05|      |
         1|APP     |     9|X       |FAILED|31-FEB-2025 14:05|             |      |
         1|APP     |    10|X       |FAILED|09-MAR-2025 14:05|             |  ####|
the rest of a wrapped line

6 rows selected.
"""


def test_spool_lines_are_parsed_or_quarantined_once_per_file(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "spool").mkdir()
    (tmp_path / "spool" / "a.lst").write_text(SPOOL)
    importer = SpoolImporter(spark, f"{tmp_path}/stored")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(importer.rows, "append", stop)
        importer.load(f"{tmp_path}/spool")
    expected = [
        (
            1,
            "APP",
            7,
            "Größe",
            "FAILED",
            datetime(2025, 3, 9, 2, 5),
            86_403_723,
            42,
            "a | b",
        ),
        *[(1, "APP", 8, None, None, datetime(2025, 3, 9, 14, 5), -5, None, None)] * 2,
    ]
    assert (
        collect_sorted_rows(
            loads.import_spool_files(spark, f"{tmp_path}/spool", f"{tmp_path}/stored")
        )
        == expected
    )
    expected_errors = [
        ("too few fields",),
        ("unreadable error_no",),
        ("unreadable log_minute",),
    ]
    assert collect_sorted_rows(importer.quarantine.read(), "problem") == expected_errors
    (tmp_path / "spool" / "b.lst").write_text(SPOOL, newline="\r\n")
    importer.load(f"{tmp_path}/spool")
    assert Counter(collect_sorted_rows(importer.contents())) == Counter(expected * 2)


def test_catalog_exports_round_trip_after_interrupted_import(
    spark, odd_rows, odd_data, tmp_path, monkeypatch
):
    # The last three lines are deliberately invalid.
    invalid_lines = [
        '{"db_id": 1, "polled_at": ',
        '{"db_id": 1}',
        '{"polled_at": "2025-03-10T08:00:00"}',
    ]
    lines = [
        json.dumps(poll, default=datetime.isoformat)
        for poll in odd_rows["database_polls"]
    ] + ["", *invalid_lines]
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "polls.json").write_text("\n".join(lines))
    importer = CatalogImporter(spark, f"{tmp_path}/stored")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(importer.views["containers"], "append", stop)
        importer.load(f"{tmp_path}/export")
    for _ in range(2):
        loads.import_catalog_exports(spark, f"{tmp_path}/export", f"{tmp_path}/stored")
    polls_by_key = {
        (poll["db_id"], poll["polled_at"]): poll for poll in odd_rows["database_polls"]
    }
    for view in importer.views:
        stored_records = (
            pq.read_table(tmp_path / "stored" / view).drop_columns("batch").to_pylist()
        )
        assert Counter(tuple(record.values()) for record in stored_records) == Counter(
            (*key, *(entry.values() if isinstance(entry, dict) else [entry]))
            for key, poll in polls_by_key.items()
            for entry in poll[view] or []
        )
    poll_columns = ("db_id", "polled_at", "db_name", "open_mode", "recovery_dest.*")
    source_df = read_table(spark, odd_data, "database_polls")
    assert collect_sorted_rows(
        importer.polls.read(), *poll_columns
    ) == collect_sorted_rows(source_df.select(*poll_columns).distinct())
    assert collect_sorted_rows(importer.quarantine.read()) == list(
        zip(invalid_lines, ["malformed", "no polled_at", "no db_id"], strict=True)
    )
