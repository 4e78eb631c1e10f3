"""Append-only streams that emit each result once, after on-time data can no longer change it.

A row is on time if it was sent within `delay` of its event time. The watermark is the maximum event time
of all on-time rows in the fleet, minus the delay. Files arrive in the order they were sent, so all on-time
rows older than the watermark have already arrived, and Spark evicts their state.
Late rows never change a result, nor do on-time rows whose file arrives behind the watermark.
Both are written once to a corrections table, so every row is counted in either the results or the corrections.
"""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.numbers import coalesce_zero
from fleetvitals.functions.times import (
    from_micros,
    time_bucket_start,
    to_zoned_timestamp,
    to_micros,
)
from fleetvitals.operators.sessions.activity import (
    is_blocked,
    is_not_idle,
    build_wait_aggregates,
)
from fleetvitals.sources.schemas import REDO_LOG_KEY, REDO_THREAD_KEY, SAMPLE_KEY
from fleetvitals.streaming.admission import TIMELY, WANTED, AdmissionRouter
from fleetvitals.streaming.runtime import (
    EVENT_TIME,
    StreamJob,
    build_append_job,
    run_concurrently,
)
from fleetvitals.streaming.sessions import (
    BLOCKER_KEY,
    MAX_EPISODE_GAP,
    WAIT_WINDOW_DURATION,
    WAIT_WINDOW_KEY,
    waiter_columns,
)

SAMPLE_DELAY = timedelta(minutes=10)
LOG_DELAY = timedelta(hours=6)

_MICROSECOND = timedelta(microseconds=1)
# Watermarks have millisecond precision. Episodes scale event time by this many ticks per microsecond, which
# keeps them exact and leaves room between adjacent sample timestamps. The scaled time overflows in the year 2262.
_TICKS = 1000


class FinalizedStream(NamedTuple):
    """The job that emits finalized `rows` and the upstream job that writes `corrections`, checkpointed separately."""

    rows: StreamJob
    corrections: StreamJob

    def run(self, every: str | None = None) -> DataFrame:
        """Run both jobs and return the finalized rows.

        With a trigger interval `every`, they run concurrently. Otherwise each processes all available input in turn.
        """
        if every:
            run_concurrently(self, every)
            return self.rows.result()
        self.corrections.start().awaitTermination()
        return self.rows.run()


def _admission_flags(
    time_col: str, sent_col: str, delay: timedelta, predicate: Column
) -> list[Column]:
    return [
        (F.col(sent_col) - F.col(time_col)).between(timedelta(), delay).alias(TIMELY),
        predicate.alias(WANTED),
    ]


def _to_interval_string(duration: timedelta) -> str:
    return f"{duration // _MICROSECOND} microseconds"


def _filter_and_watermark(
    df: DataFrame, event_time: Column, delay: timedelta
) -> DataFrame:
    """Apply a watermark that tracks the admission router's maximum event time, then keep the rows flagged `WANTED`."""
    watermarked = df.withColumn(EVENT_TIME, event_time).withWatermark(
        EVENT_TIME, _to_interval_string(delay)
    )
    # Reference the event time so that Spark does not push the filter down below the watermark.
    return watermarked.filter(F.col(WANTED) | F.col(EVENT_TIME).isNull())


def _window_start(name: str) -> Column:
    return from_micros(F.unix_micros("window.start")).alias(name)


def blocking_notices(
    samples: DataFrame,
    folder: str,
    delay: timedelta = SAMPLE_DELAY,
    max_gap: timedelta = MAX_EPISODE_GAP,
) -> FinalizedStream:
    """Emit two notices per blocking episode: `opened` with the first poll's waiters and `closed` with all waiters.

    `opened` is emitted once the watermark passes the episode start, and `closed` once it is more
    than `max_gap` past the episode end.

    A single session window aggregation produces both. Each waiter sample opens two windows: a one-tick
    probe and, just after it, one that lasts for `max_gap`. The long windows merge into the episode and
    absorb every probe except those of the first poll, which Spark therefore emits separately as soon as
    the watermark passes them.
    """
    flagged = samples.select(
        *waiter_columns(),
        "shipped_at",
        *_admission_flags("sample_ts", "shipped_at", delay, is_blocked()),
    )
    router = AdmissionRouter(flagged, SAMPLE_KEY, "sample_ts", delay, folder)
    exploded = router.admitted().withColumn("lasts", F.explode(F.lit([False, True])))
    is_long_window = F.col("lasts")
    tick = F.try_multiply(to_micros(F.col("sample_ts")), F.lit(_TICKS)) + F.when(
        is_long_window, 3
    ).otherwise(1)
    gap = F.when(
        is_long_window, _to_interval_string(max_gap * _TICKS + _MICROSECOND)
    ).otherwise(_to_interval_string(_MICROSECOND))
    windows = (
        _filter_and_watermark(exploded, F.timestamp_micros(tick), delay * _TICKS)
        .dropDuplicates([EVENT_TIME, "db_id", "inst_id", "sid"])
        .groupBy(*BLOCKER_KEY, F.session_window(EVENT_TIME, gap))
        .agg(
            F.min("sample_ts").alias("episode_start"),
            F.when(F.bool_or(is_long_window), "closed")
            .otherwise("opened")
            .alias("notice"),
            F.max(F.when(is_long_window, F.col("sample_ts"))).alias("episode_end"),
            F.greatest(F.count_if(is_long_window), F.count_if(~is_long_window)).alias(
                "waiter_samples"
            ),
            F.max("seconds_in_wait").alias("max_wait_s"),
        )
    )
    return FinalizedStream(
        build_append_job(windows.drop("session_window"), folder), router.job()
    )


def build_finalized_wait_windows(
    samples: DataFrame,
    folder: str,
    delay: timedelta = SAMPLE_DELAY,
    length: timedelta = WAIT_WINDOW_DURATION,
) -> FinalizedStream:
    """Aggregate on-time non-idle waits per window, instance and event, emitted once the watermark passes the window.

    The corrections hold the remaining non-idle samples with their `window_start`. No sample is in both
    outputs, so adding the corrections to a closed window gives its totals over all samples.
    """
    columns = [*SAMPLE_KEY, "event", "wait_class", "seconds_in_wait", "wait_time"]
    window_start = time_bucket_start(F.col("sample_ts"), length).alias("window_start")
    flags = _admission_flags("sample_ts", "shipped_at", delay, is_not_idle())
    router = AdmissionRouter(
        samples.select(window_start, *columns, "shipped_at", *flags),
        SAMPLE_KEY,
        "sample_ts",
        delay,
        folder,
    )
    windows = (
        _filter_and_watermark(
            router.admitted(), to_zoned_timestamp(F.col("sample_ts")), delay
        )
        .select(*columns, F.window(EVENT_TIME, _to_interval_string(length)))
        .dropDuplicates(["window", *SAMPLE_KEY])
        .groupBy("window", *WAIT_WINDOW_KEY[1:])
        .agg(F.count("*").alias("samples"), *build_wait_aggregates())
    )
    totals = windows.select(_window_start("window_start"), *windows.columns[1:])
    return FinalizedStream(build_append_job(totals, folder), router.job())


def build_finalized_redo_hours(
    archived_logs: DataFrame, folder: str, delay: timedelta = LOG_DELAY
) -> FinalizedStream:
    """Aggregate on-time records into redo log count and size per thread and hour, once the watermark passes the hour.

    The corrections hold the logs and sizes from the remaining records. A log is collected again whenever
    its state changes, so a closed hour may have counted it already.
    """
    log_key = [*REDO_LOG_KEY, "first_time"]
    flags = _admission_flags("first_time", "collected_at", delay, F.lit(True))
    records = archived_logs.select(
        *log_key, coalesce_zero("log_bytes").alias("log_bytes"), *flags
    )
    router = AdmissionRouter(
        records, [*log_key, "log_bytes"], "first_time", delay, folder
    )
    hourly = (
        _filter_and_watermark(
            router.admitted(), to_zoned_timestamp(F.col("first_time")), delay
        )
        .groupBy(F.window(EVENT_TIME, "1 hour"), *log_key)
        .agg(F.max("log_bytes").alias("log_bytes"))
        .groupBy("window", *REDO_THREAD_KEY)
        .agg(F.count("*").alias("switches"), F.sum("log_bytes").alias("redo_bytes"))
    )
    totals = hourly.select(
        *REDO_THREAD_KEY, _window_start("hour_start"), "switches", "redo_bytes"
    )
    return FinalizedStream(build_append_job(totals, folder), router.job())
