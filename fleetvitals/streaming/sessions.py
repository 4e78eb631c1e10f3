"""Streaming jobs over session samples."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetvitals.functions.times import time_bucket_index, time_bucket_start
from fleetvitals.operators.common.joins import lookup_join
from fleetvitals.operators.sessions.activity import (
    blocker_instance,
    is_blocked,
    is_not_idle,
    build_wait_aggregates,
)
from fleetvitals.operators.sessions.resources import INSTANCE_POLL, view_rows
from fleetvitals.scratch import checkpoint_dataframe
from fleetvitals.sources.schemas import SAMPLE_KEY, SESSION_KEY
from fleetvitals.sources.tables import BATCH_COLUMN, AppendTable, KeyedTable
from fleetvitals.streaming.runtime import (
    StreamJob,
    build_foreach_batch_job,
    deduplicate_by_key,
    store_and_read_matching_rows,
    build_upsert_job,
)

WAIT_WINDOW_KEY = ("window_start", "db_id", "inst_id", "event", "wait_class")
WAIT_WINDOW_DURATION = timedelta(minutes=5)
BLOCKER_KEY = ("db_id", "blocker_inst_id", "blocker_sid")
MAX_EPISODE_GAP = timedelta(minutes=15)


def _apply_late_limit(df: DataFrame, late_limit: str | None) -> DataFrame:
    """Deduplicate with `late_limit` as the watermark delay. Without a limit, pass all rows through statelessly."""
    return (
        df
        if late_limit is None
        else deduplicate_by_key(df, df.columns, "sample_ts", late_limit)
    )


def _aggregate_by_window(waits: DataFrame) -> DataFrame:
    return (
        waits.distinct()
        .groupBy(*WAIT_WINDOW_KEY)
        .agg(F.count("*").alias("samples"), *build_wait_aggregates())
    )


def wait_windows(
    samples: DataFrame,
    folder: str,
    late_limit: str | None = None,
    length: timedelta = WAIT_WINDOW_DURATION,
) -> StreamJob:
    """Aggregate non-idle waits per window, instance and event. A late sample updates the window it belongs to.

    Waits are stored in a table partitioned by hour, and each batch recomputes the affected windows.
    """
    window_start = time_bucket_start(F.col("sample_ts"), length).alias("window_start")
    waits = samples.filter(is_not_idle()).select(
        *SAMPLE_KEY, window_start, "event", "wait_class", "seconds_in_wait", "wait_time"
    )
    table = KeyedTable(
        samples.sparkSession,
        f"{folder}/table",
        _aggregate_by_window(waits).schema,
        WAIT_WINDOW_KEY,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored = store_and_read_matching_rows(
            batch_df, batch_id, f"{folder}/waits", "window_start"
        )
        table.upsert(_aggregate_by_window(stored.select(*waits.columns)), batch_id)

    return build_foreach_batch_job(
        _apply_late_limit(waits, late_limit), table, folder, process_batch
    )


def waiter_columns() -> list[Column | str]:
    """Return the columns needed to build episodes: the sample key, the blocker and the wait duration."""
    blocker_cols = blocker_instance().alias("blocker_inst_id"), F.col(
        "blocking_session"
    ).alias("blocker_sid")
    return [*SAMPLE_KEY, *blocker_cols, "seconds_in_wait"]


def _build_episode_fragments(waiters: DataFrame, max_gap: timedelta) -> DataFrame:
    """Pre-aggregate waiters per blocker and time bucket of length `max_gap`, within which an episode cannot split."""
    return (
        waiters.groupBy(
            *BLOCKER_KEY, time_bucket_index(F.col("sample_ts"), max_gap).alias("slot")
        )
        .agg(
            F.min("sample_ts").alias("episode_start"),
            F.max("sample_ts").alias("episode_end"),
            F.count("*").alias("waiter_samples"),
            F.max("seconds_in_wait").alias("max_wait_s"),
        )
        .drop("slot")
    )


def _merge_episode_fragments(fragments: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each blocker's fragments that are at most `max_gap` apart.

    A blocker has only a few fragments per hour, regardless of how many sessions it blocks.
    """
    blocker_window = Window.partitionBy(*BLOCKER_KEY).orderBy("episode_start")
    prev_max_end = F.max("episode_end").over(
        blocker_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments.withColumn("opens", F.col("episode_start") - prev_max_end > max_gap)
        .withColumn("episode", F.count_if("opens").over(blocker_window))
        .groupBy(*BLOCKER_KEY, "episode")
        .agg(
            F.min("episode_start").alias("episode_start"),
            F.max("episode_end").alias("episode_end"),
            F.sum("waiter_samples").alias("waiter_samples"),
            F.max("max_wait_s").alias("max_wait_s"),
        )
        .drop("episode")
    )


def blocking_episodes(
    samples: DataFrame,
    folder: str,
    late_limit: str | None = None,
    max_gap: timedelta = MAX_EPISODE_GAP,
) -> StreamJob:
    """Sessionize the waits on each blocker into episodes, splitting at gaps longer than `max_gap`.

    Spark's session windows emit an episode only once it can no longer change. Merging into the table
    instead makes open episodes visible immediately, and lets a late sample merge two stored episodes.
    """
    blocked = samples.filter(is_blocked()).select(*waiter_columns())
    table = KeyedTable(
        samples.sparkSession,
        f"{folder}/table",
        _build_episode_fragments(blocked, max_gap).schema,
        BLOCKER_KEY,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        fragments = checkpoint_dataframe(_build_episode_fragments(batch_df, max_gap))
        table.upsert(
            _merge_episode_fragments(
                table.read(matching=fragments).unionByName(fragments), max_gap
            ),
            batch_id,
        )

    return build_foreach_batch_job(
        deduplicate_by_key(blocked, SAMPLE_KEY, "sample_ts", late_limit),
        table,
        folder,
        process_batch,
    )


def undo_matches(
    samples: DataFrame, resources: DataFrame, folder: str, late_limit: str | None = None
) -> StreamJob:
    """Join samples to their open transactions, regardless of which side arrives first.

    Both sides are stored in a table partitioned by hour. A match is emitted in the first batch by which
    both sides have arrived.
    """
    session_cols = ["serial_no", "username", "status", "sql_id"]
    undo_cols = ["used_urec", "used_ublk"]
    sessions = samples.select(*SAMPLE_KEY, "saddr", *session_cols)
    open_transactions = view_rows(resources, "transaction").select(
        *INSTANCE_POLL, F.col("addr").alias("saddr"), *undo_cols
    )
    combined = sessions.unionByName(open_transactions, allowMissingColumns=True)
    table = AppendTable(
        samples.sparkSession,
        f"{folder}/table",
        combined.select(*SAMPLE_KEY, *undo_cols, *session_cols).schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored = store_and_read_matching_rows(
            batch_df, batch_id, f"{folder}/arrivals", "sample_ts"
        )
        is_sample = F.col("sid").isNotNull()
        transactions = (
            stored.filter(~is_sample)
            .groupBy(*open_transactions.columns)
            .agg(F.min(BATCH_COLUMN).alias("opened_in"))
        )
        joined = (
            stored.filter(is_sample)
            .select(*sessions.columns, BATCH_COLUMN)
            .join(transactions, [*INSTANCE_POLL, "saddr"])
        )
        matches = joined.groupBy(*table.schema.names).agg(
            F.min(F.greatest(BATCH_COLUMN, "opened_in")).alias(BATCH_COLUMN)
        )
        table.append(matches.filter(F.col(BATCH_COLUMN) == batch_id), batch_id)

    return build_foreach_batch_job(
        _apply_late_limit(combined, late_limit), table, folder, process_batch
    )


def session_registry(samples: DataFrame, folder: str) -> StreamJob:
    """Maintain the latest state of every session ever seen, and whether it appeared in its instance's latest poll."""
    state_cols = [
        "con_name",
        "username",
        "status",
        "event",
        "sql_id",
        "blocking_session",
    ]
    sessions = samples.groupBy(*SESSION_KEY).agg(
        F.min("sample_ts").alias("first_seen"),
        F.max_by(
            F.struct(F.col("sample_ts").alias("last_seen"), *state_cols), "sample_ts"
        ).alias("last"),
    )
    job = build_upsert_job(
        sessions.select(*SESSION_KEY, "first_seen", "last.*"), SESSION_KEY, folder
    )

    def read_with_current_flag() -> DataFrame:
        # No row arrives when a session ends, so `is_current` is computed at read time.
        registry = job.result()
        instance_key = ["db_id", "inst_id"]
        latest_polls = registry.groupBy(*instance_key).agg(
            F.max("last_seen").alias("last_poll")
        )
        is_current = (F.col("last_seen") == F.col("last_poll")).alias("is_current")
        return lookup_join(
            registry, latest_polls, instance_key, ["sid", "serial_no"]
        ).select(*registry.columns, is_current)

    return replace(job, result=read_with_current_flag)
