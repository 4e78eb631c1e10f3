"""Assess point-in-time restore readiness and identify the backups and redo logs each database requires."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.numbers import coalesce_zero
from fleetvitals.functions.times import timestamp_lit
from fleetvitals.operators.common.groups import top_n_per_group
from fleetvitals.operators.common.joins import lookup_join
from fleetvitals.operators.common.series import (
    NUMBERS_PER_CHUNK,
    Fold,
    aggregate_earlier_rows,
    aggregate_preceding_rows,
)
from fleetvitals.operators.protection.backups import (
    DATABASE_BACKUPS,
    USABLE_STATUSES,
    current_jobs,
)
from fleetvitals.sources.schemas import BACKUP_JOB_KEY, REDO_LOG_KEY, REDO_THREAD_KEY

FULL, INCREMENTAL = DATABASE_BACKUPS
_JOB_KEY = BACKUP_JOB_KEY[1:]


def _inclusive_count(first_col: str, last_col: str) -> Column:
    return F.col(last_col) - F.col(first_col) + 1


def select_restore_backups(backup_jobs: DataFrame, target_time: datetime) -> DataFrame:
    """Select the backup jobs required to restore each database to `target_time`.

    The chain starts with the latest usable full or level 0 backup completed by that time. Ties go to
    the level 0 backup, because only it can be rolled forward with later incremental backups.
    """
    jobs = backup_jobs.select(
        *(
            *BACKUP_JOB_KEY,
            "collected_at",
            "status",
            "input_type",
            "start_time",
            "end_time",
        ),
        F.array_contains("set_details.incremental_level", 0).alias("has_level_0"),
    )
    input_type = F.col("input_type")
    start_time = F.col("start_time")
    is_completed = F.col("status").isin(*USABLE_STATUSES) & F.col("end_time").between(
        start_time, timestamp_lit(target_time)
    )
    usable_jobs = current_jobs(jobs).filter(
        is_completed & input_type.isin(FULL, INCREMENTAL)
    )
    order_by = [
        start_time.desc(),
        (input_type == INCREMENTAL).desc(),
        *map(F.desc, _JOB_KEY),
    ]
    base_jobs = top_n_per_group(
        usable_jobs.filter((input_type == FULL) | F.col("has_level_0")),
        ["db_id"],
        order_by,
        1,
        "rank",
    )
    base_lookup = base_jobs.select(
        "db_id",
        F.struct(*_JOB_KEY).alias("base"),
        input_type.alias("base_type"),
        start_time.alias("base_start"),
    )
    extends_base = (
        (F.col("base_type") == INCREMENTAL)
        & (input_type == INCREMENTAL)
        & (start_time > F.col("base_start"))
    )
    chain = lookup_join(usable_jobs, base_lookup, ["db_id"], _JOB_KEY).filter(
        (F.struct(*_JOB_KEY) == F.col("base")) | extends_base
    )
    return chain.select(*BACKUP_JOB_KEY, "input_type", "start_time", "end_time")


def with_restore_step(backups: DataFrame) -> DataFrame:
    """Add a 1-based `step` column giving the order in which each database's backups are applied."""
    with_prior_count = aggregate_earlier_rows(
        backups, ["db_id"], "start_time", _JOB_KEY, step=Fold(F.sum, F.lit(1))
    )
    return with_prior_count.select(
        "db_id", (coalesce_zero("step") + 1).alias("step"), *backups.columns[1:]
    )


def get_required_log_ranges(
    archived_logs: DataFrame, backups: DataFrame, target_time: datetime
) -> DataFrame:
    """Return the `first_needed` and `last_needed` log sequence numbers for each redo thread.

    These are the logs that were current when the last of the `backups` started and at `target_time`.
    A thread that started in between is required from its first log; one that started later is excluded.
    """

    def current_sequence_at(timestamp: Column) -> Column:
        return F.max(F.when(F.col("first_time") <= timestamp, F.col("sequence_no")))

    redo_starts = backups.groupBy("db_id").agg(F.max("start_time").alias("redo_from"))
    logs = lookup_join(
        archived_logs.select(*REDO_LOG_KEY, "first_time"),
        redo_starts,
        ["db_id"],
        ["sequence_no"],
    )
    first_needed = F.coalesce(
        current_sequence_at(F.col("redo_from")), F.min("sequence_no")
    ).alias("first_needed")
    ranges = logs.groupBy(*REDO_THREAD_KEY).agg(
        first_needed,
        current_sequence_at(timestamp_lit(target_time)).alias("last_needed"),
    )
    return ranges.dropna().withColumn(
        "logs_needed", _inclusive_count("first_needed", "last_needed")
    )


def missing_logs(archived_logs: DataFrame, required_ranges: DataFrame) -> DataFrame:
    """Find required logs that no destination has archived. Gaps are returned as ranges and never enumerated."""
    sequence_no = F.col("sequence_no")
    archived = archived_logs.filter(F.col("archived") == "YES").select(*REDO_LOG_KEY)
    in_range = lookup_join(archived, required_ranges, REDO_THREAD_KEY, [sequence_no])
    in_range = (
        in_range.filter(
            sequence_no.between(F.col("first_needed"), F.col("last_needed"))
        )
        .select(*REDO_LOG_KEY)
        .distinct()
    )
    sentinels = required_ranges.select(
        *REDO_THREAD_KEY,
        F.explode(F.array(F.col("first_needed") - 1, F.col("last_needed") + 1)),
    )
    chunk_id = F.floor(sequence_no / NUMBERS_PER_CHUNK)
    with_previous = aggregate_preceding_rows(
        in_range.union(sentinels),
        REDO_THREAD_KEY,
        [sequence_no],
        chunk_id,
        previous=Fold(F.max, sequence_no),
    )
    gap_bounds = (F.col("previous") + 1).alias("first_missing"), (
        sequence_no - 1
    ).alias("last_missing")
    gaps = with_previous.select(*REDO_THREAD_KEY, *gap_bounds)
    return gaps.withColumn(
        "logs_missing", _inclusive_count("first_missing", "last_missing")
    ).filter("logs_missing > 0")


def assess_restore_readiness(
    databases: DataFrame,
    backups: DataFrame,
    required_ranges: DataFrame,
    missing_ranges: DataFrame,
) -> DataFrame:
    """Return each database's backup and log counts and its `verdict`: no_backup, no_redo, redo_gap or ready."""
    backup_chains = backups.groupBy("db_id").agg(
        F.min("start_time").alias("base_start"),
        F.count("*").alias("backups_needed"),
        F.max("start_time").alias("redo_from"),
    )
    plans = databases.select("db_id").distinct().join(backup_chains, "db_id", "left")
    for ranges, count_col in (
        (required_ranges, "logs_needed"),
        (missing_ranges, "logs_missing"),
    ):
        plans = plans.join(
            ranges.groupBy("db_id").agg(F.sum(count_col).alias(count_col)),
            "db_id",
            "left",
        )
    verdict = (
        F.when(F.col("backups_needed") == 0, "no_backup")
        .when(F.col("logs_needed") == 0, "no_redo")
        .when(F.col("logs_missing") > 0, "redo_gap")
        .otherwise("ready")
    )
    return plans.fillna(0).withColumn("verdict", verdict)
