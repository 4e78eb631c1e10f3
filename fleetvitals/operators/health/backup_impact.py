"""Measure the impact of backups on database session waits."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.numbers import sum_or_zero
from fleetvitals.functions.times import timestamp_lit
from fleetvitals.operators.common.series import Fold, aggregate_earlier_rows
from fleetvitals.operators.protection.backups import current_jobs
from fleetvitals.operators.sessions.activity import deduplicate_samples, is_active
from fleetvitals.sources.schemas import POLL_KEY


def _flag_polls_during_backup(samples: DataFrame, backup_jobs: DataFrame) -> DataFrame:
    """Return each poll with a `during` flag that is true if a backup job was running at poll time.

    Polls and job starts are unioned into one timeline to avoid joining each poll to every job of its database.
    """
    job_starts = (
        current_jobs(backup_jobs)
        .filter(F.col("start_time").isNotNull())
        .select(
            "db_id",
            F.col("start_time").alias("sample_ts"),
            F.coalesce("end_time", timestamp_lit(datetime.max)).alias("ends"),
        )
    )
    timeline = (
        samples.select(*POLL_KEY)
        .distinct()
        .unionByName(job_starts, allowMissingColumns=True)
    )
    with_busy_until = aggregate_earlier_rows(
        timeline,
        ["db_id"],
        "sample_ts",
        ties=[F.asc_nulls_last("ends")],
        busy_until=Fold(F.max, F.col("ends")),
    )
    during_backup = F.coalesce(F.col("sample_ts") < F.col("busy_until"), F.lit(False))
    return with_busy_until.filter(F.col("ends").isNull()).select(
        *POLL_KEY, during_backup.alias("during")
    )


def compare_waits_during_backups(
    samples: DataFrame, backup_jobs: DataFrame
) -> DataFrame:
    """Compare average active sessions per poll during and outside backups, by database and wait class."""
    polls = _flag_polls_during_backup(samples, backup_jobs)
    during_backup = F.col("during")
    wait_counts = (
        deduplicate_samples(samples.filter(is_active()), "wait_class")
        .groupBy(*POLL_KEY, "wait_class")
        .count()
        .join(polls, list(POLL_KEY))
        .groupBy("db_id", "wait_class")
        .agg(
            sum_or_zero(F.when(during_backup, F.col("count"))).alias("samples_during"),
            sum_or_zero(F.when(~during_backup, F.col("count"))).alias(
                "samples_outside"
            ),
        )
    )
    poll_counts = polls.groupBy("db_id").agg(
        F.count_if(during_backup).alias("polls_during"),
        F.count_if(~during_backup).alias("polls_outside"),
    )
    return wait_counts.join(poll_counts, "db_id").withColumns(
        {
            f"avg_{period}": F.try_divide(f"samples_{period}", f"polls_{period}")
            for period in ("during", "outside")
        }
    )
