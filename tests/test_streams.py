"""Streams give the result of one pass over all rows, however the rows arrive."""

from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from fleetvitals.plans import streams
from fleetvitals.sources.tables import AppendTable, KeyedTable
from fleetvitals.sources.telemetry import stream_table
from fleetvitals.specifications import load_specification
from fleetvitals.streaming import alerts, redo, sessions
from fleetvitals.streaming.runtime import STATE_DEFAULTS, without_recent_repeats
from tests.support import (
    Stopped,
    assert_matches_sql,
    at,
    collect_sorted_rows,
    settings,
    run_and_count_state_rows,
    write_tables,
)

STREAM_SOURCE_TABLES = {
    streams.stream_wait_state: ["session_samples"],
    streams.stream_blocking_episodes: ["session_samples"],
    streams.stream_session_registry: ["session_samples"],
    streams.stream_undo_sessions: ["session_samples", "session_resources"],
    streams.stream_archive_hourly: ["archived_logs"],
    streams.stream_standby_gap: ["archived_logs"],
    streams.stream_mount_alerts: ["host_outputs"],
    streams.stream_failed_job_alerts: ["job_runs"],
}


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.mark.parametrize("stream", STREAM_SOURCE_TABLES)
def test_rows_may_come_late_and_again_across_restarts(
    spark, odd_rows, tmp_path, stream
):
    fleet = write_tables(tmp_path, {"database_polls": odd_rows["database_polls"]})
    for arrival in range(3):
        write_tables(
            tmp_path,
            {name: odd_rows[name][arrival::3] for name in STREAM_SOURCE_TABLES[stream]},
        )
        assert (
            assert_matches_sql(
                stream(spark, fleet, f"{tmp_path}/out"),
                fleet,
                load_specification(stream.__name__),
            )
            > 0
        )


@pytest.mark.parametrize(
    "stored", [False, True], ids=["before storing", "after storing"]
)
@pytest.mark.parametrize(
    ("stream", "kind", "write"),
    [
        (streams.stream_wait_state, KeyedTable, "upsert"),
        (streams.stream_blocking_episodes, KeyedTable, "upsert"),
        (streams.stream_archive_hourly, KeyedTable, "upsert"),
        (streams.stream_undo_sessions, AppendTable, "append"),
    ],
)
def test_a_batch_that_is_cut_off_counts_once(
    spark, odd_rows, tmp_path, monkeypatch, stream, kind, write, stored
):
    def arrive_and_run(part):
        fleet = write_tables(
            tmp_path,
            {name: odd_rows[name][part::2] for name in STREAM_SOURCE_TABLES[stream]},
        )
        return stream(spark, fleet, f"{tmp_path}/out")

    def cut_off(table, rows, batch, store=getattr(kind, write)):
        if stored:
            store(table, rows, batch)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(kind, write, cut_off)
        arrive_and_run(0)
    assert_matches_sql(
        arrive_and_run(1), str(tmp_path), load_specification(stream.__name__)
    )


@pytest.mark.parametrize(
    ("job", "tables", "kept"),
    [
        (sessions.wait_windows, ["session_samples"], "waits"),
        (sessions.undo_matches, ["session_samples", "session_resources"], "arrivals"),
    ],
)
def test_old_samples_take_no_stream_state_and_are_not_read_again(
    spark, tmp_path, job, tables, kept
):
    # The last batch has a row on either side of the hours that came before.
    for hours in ([0], [1], [-1, 2]):
        sample = dict(wait_class="Commit")
        opened = dict(view_name="transaction", addr="A1")
        rows = {"session_samples": sample, "session_resources": opened}
        arrived = {
            name: [rows[name] | dict(sample_ts=at(hours=hour)) for hour in hours]
            for name in tables
        }
        fleet = write_tables(tmp_path, arrived)
        stream = job(
            *(stream_table(spark, fleet, name) for name in tables), f"{tmp_path}/out"
        )
        query = stream.start()
        query.awaitTermination()
        assert (
            query.lastProgress.numInputRows == len(tables) * len(hours)
            and not query.lastProgress.stateOperators
        )
        filed = list((tmp_path / "out" / kept).glob("hour=*"))
        assert stream.result().count() == len(filed)
        # Reading one of these hours again would now fail.
        for hour in filed:
            (hour / "damaged.parquet").write_text("made up")
    assert len(filed) == 4


def test_a_late_sample_redoes_only_the_window_of_its_own_database(spark, tmp_path):
    waits = [
        dict(db_id=db_id, sample_ts=at(minute), wait_class="Commit")
        for db_id in (1, 2, 3)
        for minute in (0, 5)
    ]
    for arrived in (waits, [waits[0] | dict(sid=2), waits[5] | dict(sid=2)]):
        streams.stream_wait_state(
            spark,
            write_tables(tmp_path, {"session_samples": arrived}),
            f"{tmp_path}/out",
        )
    redone = spark.read.parquet(f"{tmp_path}/out/table/batch=1")
    assert collect_sorted_rows(redone, "db_id", "window_start", "samples") == [
        (1, at(0), 2),
        (3, at(5), 2),
    ]


def test_an_alert_that_the_state_has_forgotten_is_still_not_raised_again(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        alerts,
        "without_recent_repeats",
        partial(without_recent_repeats, memory="1 millisecond"),
    )
    remembered = []
    for days in ([0, 0, 1, 2], [400], [0, -30]):
        listings = [
            dict(captured_at=at(days=day), output_text="a 1G 1G 0 99% /a")
            for day in days
        ]
        outputs = stream_table(
            spark, write_tables(tmp_path, {"host_outputs": listings}), "host_outputs"
        )
        job = alerts.mount_alerts(outputs, f"{tmp_path}/out")
        remembered.append(run_and_count_state_rows(job))
    assert remembered == [3, 1, 2]
    assert collect_sorted_rows(job.result(), "captured_at") == [
        (at(days=day),) for day in (-30, 0, 1, 2, 400)
    ]


def test_a_table_that_is_ahead_of_the_saved_progress_is_an_error(spark, tmp_path):
    for sequence in (1, 2):
        fleet = write_tables(tmp_path, {"archived_logs": [dict(sequence_no=sequence)]})
        job = redo.standby_gaps(
            stream_table(spark, fleet, "archived_logs"), f"{tmp_path}/out"
        )
        job.run()
    with pytest.raises(StreamingQueryException, match="ahead"):
        replace(job, folder=f"{tmp_path}/without-progress").run()


def test_a_later_record_corrects_a_logs_size(spark, tmp_path):
    def hours_after(*records):
        fleet = write_tables(tmp_path, {"archived_logs": list(records)})
        return collect_sorted_rows(
            streams.stream_archive_hourly(spark, fleet, f"{tmp_path}/out"),
            "switches",
            "redo_bytes",
        )

    assert hours_after(dict(first_time=None)) == []
    assert hours_after(
        dict(first_time=at(5), log_bytes=10), dict(sequence_no=2, first_time=at(59))
    ) == [(2, 10)]
    assert hours_after(dict(first_time=at(5), log_bytes=25, dest_id=2)) == [(2, 25)]


def test_a_late_sample_joins_two_episodes(spark, tmp_path):
    def episodes_after(*minutes):
        fleet = write_tables(
            tmp_path,
            {
                "session_samples": [
                    dict(sample_ts=at(m), blocking_session=9) for m in minutes
                ]
            },
        )
        episodes = streams.stream_blocking_episodes(spark, fleet, f"{tmp_path}/out")
        return collect_sorted_rows(
            episodes, "episode_start", "episode_end", "waiter_samples"
        )

    assert episodes_after(0, 30) == [(at(0), at(0), 1), (at(30), at(30), 1)]
    assert episodes_after(15, 30, 45.01) == [
        (at(0), at(30), 3),
        (at(45.01), at(45.01), 1),
    ]


@pytest.mark.parametrize(
    "stream",
    [
        streams.stream_wait_state,
        streams.stream_blocking_episodes,
        streams.stream_undo_sessions,
        streams.stream_mount_alerts,
        streams.stream_failed_job_alerts,
    ],
)
def test_a_late_limit_ignores_only_rows_later_than_that(spark, tmp_path, stream):
    def rows_after(*hours):
        times = {hour: at(hours=hour) for hour in hours}
        arrivals = {
            "session_samples": [
                dict(sample_ts=t, wait_class="Commit", blocking_session=9)
                for t in times.values()
            ],
            "session_resources": [
                dict(sample_ts=t, view_name="transaction", addr="A1")
                for t in times.values()
            ],
            "host_outputs": [
                dict(captured_at=t, output_text="a 1G 1G 0 99% /a")
                for t in times.values()
            ],
            "job_runs": [
                dict(log_id=hour, log_date=t, status="FAILED")
                for hour, t in times.items()
            ],
            "database_polls": [],
        }
        return stream(
            spark,
            write_tables(tmp_path, arrivals),
            f"{tmp_path}/out",
            late_limit="2 hours",
        ).count()

    assert rows_after(0, 10) == 2
    assert rows_after(0, 1, 9, 10) == 3


def test_a_running_stream_picks_up_new_files_and_leaves_the_session_as_it_was(
    spark, tmp_path
):
    fleet = write_tables(
        tmp_path, {"archived_logs": [dict(sequence_no=9, archived="YES")]}
    )
    job = redo.standby_gaps(
        stream_table(spark, fleet, "archived_logs"), f"{tmp_path}/out"
    )
    query = job.start(every="100 milliseconds")
    try:
        assert all(spark.conf.get(key, None) is None for key in STATE_DEFAULTS)
        query.processAllAvailable()
        write_tables(
            tmp_path, {"archived_logs": [dict(sequence_no=5, dest_id=2, applied="YES")]}
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result(), "log_gap") == [(4,)]
