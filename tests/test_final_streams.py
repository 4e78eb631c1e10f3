"""Test that finalized streams emit each row exactly once when due, evict its state, and route late rows to corrections."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from time import monotonic, sleep

import pytest
from pyspark.errors import StreamingQueryException

from fleetvitals.plans import streams
from fleetvitals.sources import files
from fleetvitals.sources.telemetry import stream_table
from fleetvitals.specifications import load_specification
from fleetvitals.streaming import final
from tests.odd_fleet import MICROSECOND
from tests.support import (
    assert_matches_sql,
    at,
    collect_sorted_rows,
    settings,
    run_and_count_state_rows,
    stop,
    write_tables,
)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def sample(sample_ts, late=timedelta(), **overrides):
    return dict(sample_ts=sample_ts, shipped_at=sample_ts + late, **overrides)


def waiter(sample_ts, sid=1, seconds_in_wait=None, late=timedelta()):
    return sample(
        sample_ts, late, sid=sid, blocking_session=9, seconds_in_wait=seconds_in_wait
    )


def generate_samples():
    """Generate samples ordered by `shipped_at`, with event times and delays on and around every boundary."""
    rng = random.Random(1)
    minute = timedelta(minutes=1)
    delays = [
        -MICROSECOND,
        timedelta(),
        timedelta(),
        4 * minute,
        10 * minute,
        10 * minute,
        10 * minute + MICROSECOND,
        90 * minute,
    ]
    keys = {
        (
            rng.randrange(2),
            at(5 * rng.randrange(40)) + MICROSECOND * rng.randrange(2),
            n % 3,
        )
        for n in range(260)
    }
    rows = [
        sample(
            sample_ts,
            rng.choice(delays),
            db_id=db_id,
            sid=sid,
            blocking_session=rng.choice([None, 7, 8, 9]),
        )
        | dict(
            wait_class=rng.choice(["Idle", "Commit", None]),
            seconds_in_wait=rng.choice([None, -1, 3, 8]),
        )
        for db_id, sample_ts, sid in sorted(keys)
    ]
    return sorted(rows + rows[::4], key=lambda row: row["shipped_at"])


def test_notices_follow_fleet_wide_watermark_with_microsecond_precision(
    spark, tmp_path
):
    def ingest_and_collect_notices(*rows):
        data_dir = write_tables(tmp_path, {"session_samples": list(rows)})
        return [
            row[3:]
            for row in collect_sorted_rows(
                streams.stream_blocking_notices(spark, data_dir, f"{tmp_path}/out")
            )
        ]

    max_lateness = timedelta(minutes=10)
    just_on_time = waiter(at(0), 2, 5, late=max_lateness)
    too_late = waiter(at(0), 3, 99, late=max_lateness + MICROSECOND)
    opened = (at(0), "opened", None, 2, 5)
    closed = (at(0), "closed", at(15), 3, 7)
    assert ingest_and_collect_notices(waiter(at(0)), sample(at(10), db_id=2)) == []
    assert ingest_and_collect_notices(
        just_on_time, just_on_time, too_late, sample(at(10) + MICROSECOND, db_id=2)
    ) == [opened]
    assert ingest_and_collect_notices(
        too_late,
        waiter(at(15), 1, 7),
        waiter(at(30) + MICROSECOND),
        sample(at(40), db_id=2),
    ) == [opened]
    assert ingest_and_collect_notices(
        sample(at(40) + MICROSECOND, db_id=2), sample(at(999), late=-MICROSECOND)
    ) == [closed, opened]
    corrections_df = spark.read.parquet(f"{tmp_path}/out/corrections/table")
    assert collect_sorted_rows(
        corrections_df, "sample_ts", "sid", "seconds_in_wait"
    ) == [(at(0), 3, 99)]


def test_batch_replay_does_not_retract_or_duplicate_notices(spark, tmp_path):
    rows, emitted = generate_samples(), set()
    for offset in range(0, len(rows), 70):
        data_dir = write_tables(
            tmp_path, {"session_samples": rows[offset : offset + 70]}
        )
        notices_df = streams.stream_blocking_notices(spark, data_dir, f"{tmp_path}/out")
        assert assert_matches_sql(
            notices_df, data_dir, load_specification("stream_blocking_notices")
        ) > len(emitted)
        assert emitted <= (emitted := set(collect_sorted_rows(notices_df)))
        # Simulate both streams crashing after writing their last batch but before committing it to the checkpoint.
        for commits_dir in (
            tmp_path / "out/progress/commits",
            tmp_path / "out/corrections/progress/commits",
        ):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for path in (
                commits_dir / str(last_batch_id),
                commits_dir / f".{last_batch_id}.crc",
            ):
                path.unlink(missing_ok=True)


def test_closed_episodes_are_evicted_from_state(spark, tmp_path):
    state_row_counts = []
    for hour in range(3):
        blockers = range(20 * hour, 20 * hour + 20)
        rows = [
            sample(at(m, hours=hour), sid=n, blocking_session=n)
            for m in (0, 5, 55)
            for n in blockers
        ]
        samples_df = stream_table(
            spark, write_tables(tmp_path, {"session_samples": rows}), "session_samples"
        )
        job, late_data_router = final.blocking_notices(samples_df, f"{tmp_path}/out")
        late_data_router.run()
        state_row_counts.append(run_and_count_state_rows(job))
        assert job.result().count() == 40 + 80 * hour
    assert state_row_counts[0] == state_row_counts[1] == state_row_counts[2] > 0


def assert_corrections_complete_the_windows(stream, data_dir):
    windows_df = stream.rows.result()
    late_df = stream.corrections.result().selectExpr(
        *windows_df.columns[:5], "1", "seconds_in_wait", "wait_time"
    )
    totals_df = (
        windows_df.union(late_df)
        .groupBy(*windows_df.columns[:5])
        .sum(*windows_df.columns[5:])
        .toDF(*windows_df.columns)
    )
    assert (
        late_df.count()
        and windows_df.count()
        and assert_matches_sql(
            totals_df, data_dir, load_specification("stream_wait_state")
        )
    )


def test_closed_windows_plus_corrections_match_totals(spark, tmp_path):
    rows = [*generate_samples(), sample(at(days=1))]
    for offset in range(0, len(rows), 100):
        data_dir = write_tables(
            tmp_path, {"session_samples": rows[offset : offset + 100]}
        )
        stream = final.build_finalized_wait_windows(
            stream_table(spark, data_dir, "session_samples"), f"{tmp_path}/out"
        )
        assert assert_matches_sql(
            stream.run(), data_dir, load_specification("stream_closed_wait_windows")
        )
    assert_corrections_complete_the_windows(stream, data_dir)


def test_closed_windows_plus_corrections_match_totals_with_out_of_order_and_duplicate_input(
    spark, tmp_path
):
    rows = generate_samples()
    for batch in (
        rows[60:150],
        rows[:90] + rows[220:],
        rows[120:260] + rows[:30],
        [*rows, sample(at(days=1))],
    ):
        data_dir = write_tables(tmp_path, {"session_samples": batch})
        stream = final.build_finalized_wait_windows(
            stream_table(spark, data_dir, "session_samples"), f"{tmp_path}/out"
        )
        stream.run()
    assert_corrections_complete_the_windows(stream, data_dir)


def test_hourly_redo_window_closes_once_and_late_records_become_corrections(
    spark, tmp_path
):
    def make_log_record(sequence_no, switch_minute, collected_minute, log_bytes):
        return dict(
            sequence_no=sequence_no,
            first_time=at(switch_minute),
            collected_at=at(collected_minute),
            log_bytes=log_bytes,
        )

    def ingest_and_collect(*records):
        logs_df = stream_table(
            spark,
            write_tables(tmp_path, {"archived_logs": list(records)}),
            "archived_logs",
        )
        stream = final.build_finalized_redo_hours(
            logs_df, f"{tmp_path}/out", timedelta(minutes=30)
        )
        closed_hours = collect_sorted_rows(
            stream.run(), "hour_start", "switches", "redo_bytes"
        )
        return closed_hours, collect_sorted_rows(
            stream.corrections.result(), "sequence_no", "log_bytes"
        )

    assert ingest_and_collect(
        make_log_record(1, 5, 6, None),
        make_log_record(2, 59, 60, 10),
        dict(first_time=None),
    ) == ([], [])
    assert ingest_and_collect(
        make_log_record(2, 59, 89, 25), make_log_record(4, 90, 90, 1)
    ) == ([(at(0), 2, 25)], [])
    assert ingest_and_collect(
        make_log_record(3, 59, 91, 7), make_log_record(3, 59, 95, 7)
    ) == ([(at(0), 2, 25)], [(3, 7)])


def collect_notices_and_corrections(spark, data_dir, *rows):
    samples_df = stream_table(
        spark,
        write_tables(data_dir, {"session_samples": list(rows)}),
        "session_samples",
    )
    stream = final.blocking_notices(samples_df, f"{data_dir}/out")
    notices = collect_sorted_rows(
        stream.run(), "episode_start", "notice", "waiter_samples"
    )
    return notices, collect_sorted_rows(stream.corrections.result(), "sample_ts", "sid")


def test_on_time_rows_in_delayed_file_become_corrections_unless_already_counted(
    spark, tmp_path, caplog
):
    initial_notices = [(at(0), "closed", 1), (at(0), "opened", 1)]
    assert collect_notices_and_corrections(
        spark, tmp_path, waiter(at(0)), sample(at(60))
    ) == (initial_notices, [])
    delayed_rows = (
        waiter(at(0)),
        waiter(at(0), 2),
        waiter(at(50) - MICROSECOND),
        waiter(at(50)),
        sample(at(61)),
    )
    notices, corrections = collect_notices_and_corrections(
        spark, tmp_path, *delayed_rows
    )
    assert notices == [*initial_notices, (at(50), "opened", 1)]
    assert corrections == [(at(0), 2), (at(50) - MICROSECOND, 1)]
    assert "out of order" in caplog.text


def test_crash_between_corrections_and_admitted_writes_causes_no_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    original_publish = files.publish
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(
            files,
            "publish",
            lambda *args: (stop if "/admitted/" in args[-1] else original_publish)(
                *args
            ),
        )
        collect_notices_and_corrections(
            spark, tmp_path, waiter(at(0)), waiter(at(0), 2, late=timedelta(hours=1))
        )
    assert collect_notices_and_corrections(spark, tmp_path, sample(at(11))) == (
        [(at(0), "opened", 1)],
        [(at(0), 2)],
    )


def test_running_stream_emits_notice_when_new_file_arrives(spark, tmp_path):
    samples_df = stream_table(
        spark,
        write_tables(tmp_path, {"session_samples": [waiter(at(0))]}),
        "session_samples",
    )
    stream = final.blocking_notices(samples_df, f"{tmp_path}/out")
    deadline = monotonic() + 120
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(stream.run, "200 milliseconds")
        try:
            while len(spark.streams.active) < 2 and not future.done():
                sleep(0.1)
            write_tables(tmp_path, {"session_samples": [sample(at(11))]})
            while (
                stream.rows.result().isEmpty()
                and not future.done()
                and monotonic() < deadline
            ):
                sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(future.result(), "episode_start", "notice") == [
        (at(0), "opened")
    ]
