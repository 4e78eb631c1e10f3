"""Detect scheduled job runs that never executed and therefore logged no failure."""

from datetime import datetime, timedelta
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.times import from_micros, timestamp_lit, to_micros
from fleetvitals.operators.common.series import Fold, aggregate_later_rows
from fleetvitals.scratch import spilled
from fleetvitals.sources.schemas import CATALOG_POLL_KEY, SCHEDULER_JOB_KEY

ACTIVE_STATES = ("SCHEDULED", "RUNNING")
# Supported calendar frequencies and their durations.
FREQUENCY_UNITS = {
    "MINUTELY": timedelta(minutes=1),
    "HOURLY": timedelta(hours=1),
    "DAILY": timedelta(days=1),
    "WEEKLY": timedelta(weeks=1),
}
_CALENDAR_PATTERN = (
    rf"^FREQ=({'|'.join(FREQUENCY_UNITS)})(?:;INTERVAL=([1-9][0-9]{{0,2}}))?\z"
)
# Slots are generated in chunks of this size so that a long polling gap never produces one huge array.
_SLOTS_PER_CHUNK = 1024


def _parse_period_micros(calendar: Column) -> Column:
    """Parse a calendar expression into the microseconds between runs, or null if it is unsupported."""
    micros_by_frequency = (
        (frequency, duration // timedelta(microseconds=1))
        for frequency, duration in FREQUENCY_UNITS.items()
    )
    unit_micros = F.create_map(*map(F.lit, chain.from_iterable(micros_by_frequency)))[
        F.regexp_extract(calendar, _CALENDAR_PATTERN, 1)
    ]
    return unit_micros * F.coalesce(
        F.regexp_extract(calendar, _CALENDAR_PATTERN, 2).try_cast("int"), F.lit(1)
    )


def _get_scheduled_jobs(database_polls: DataFrame) -> DataFrame:
    jobs = database_polls.select(*CATALOG_POLL_KEY, F.inline("scheduler_jobs")).dropna(
        subset=SCHEDULER_JOB_KEY
    )
    return jobs.filter(F.col("state").isin(*ACTIVE_STATES)).withColumn(
        "period", _parse_period_micros(F.col("repeat_interval"))
    )


def find_unsupported_calendars(database_polls: DataFrame) -> DataFrame:
    """Return scheduled jobs with a missing or unsupported calendar expression, and when it was last seen."""
    unsupported = _get_scheduled_jobs(database_polls).filter(F.col("period").isNull())
    return unsupported.groupBy(
        *SCHEDULER_JOB_KEY, "repeat_interval", "schedule_name"
    ).agg(F.max("polled_at").alias("last_seen"))


def build_expected_run_slots(database_polls: DataFrame, as_of: datetime) -> DataFrame:
    """Build the distinct time slots (`starts` to `ends`) in which each job was expected to run.

    Only slots that ended by `as_of` are included. A polled schedule is valid until the database's next poll.
    """
    polls = database_polls.select(*CATALOG_POLL_KEY).distinct()
    with_next_poll = aggregate_later_rows(
        polls, ["db_id"], "polled_at", next_poll=Fold(F.min, F.col("polled_at"))
    )
    jobs = _get_scheduled_jobs(database_polls).select(
        *SCHEDULER_JOB_KEY, "polled_at", "next_run_date", "period"
    )
    period = F.col("period")
    polled_us = to_micros(F.col("polled_at"))
    next_run_us = to_micros(F.col("next_run_date"))
    bounds = {
        "first": F.greatest(
            next_run_us, polled_us + F.pmod(next_run_us - polled_us, period)
        ),
        "last": F.least(
            to_micros(timestamp_lit(as_of)) - period, to_micros(F.col("next_poll")) - 1
        ),
    }
    chunks = (
        jobs.dropna()
        .join(with_next_poll, list(CATALOG_POLL_KEY))
        .withColumns(bounds)
        .filter("first <= last")
        .withColumn(
            "first", F.explode(F.sequence("first", "last", period * _SLOTS_PER_CHUNK))
        )
        .select(*SCHEDULER_JOB_KEY, "period", "first", "last")
        .distinct()
    )
    slot_starts = F.sequence(
        "first",
        F.least("last", F.col("first") + period * (_SLOTS_PER_CHUNK - 1)),
        period,
    )
    slots = chunks.withColumn("start", F.explode(slot_starts))
    slot_bounds = from_micros(F.col("start")).alias("starts"), from_micros(
        F.col("start") + period
    ).alias("ends")
    return slots.select(*SCHEDULER_JOB_KEY, *slot_bounds).distinct()


def find_missed_runs(
    database_polls: DataFrame, job_runs: DataFrame, as_of: datetime
) -> DataFrame:
    """Count the expected and missed (unlogged) runs per job, with the times of the first and last miss.

    Slots and runs are unioned into one timeline per job, and each slot is matched to the first run at or after its start.
    """
    runs = (
        job_runs.select(
            *SCHEDULER_JOB_KEY, "log_date", F.col("log_date").alias("starts")
        )
        .dropna()
        .distinct()
    )
    timeline = spilled(build_expected_run_slots(database_polls, as_of)).unionByName(
        runs, allowMissingColumns=True
    )
    next_run = Fold(F.min, F.col("log_date"))
    with_next_run = aggregate_later_rows(
        timeline,
        SCHEDULER_JOB_KEY,
        "starts",
        [F.asc_nulls_first("ends")],
        next_run=next_run,
    )
    missed_at = F.when(
        F.col("next_run").isNull() | (F.col("next_run") >= F.col("ends")),
        F.col("starts"),
    )
    return (
        with_next_run.filter(F.col("ends").isNotNull())
        .groupBy(*SCHEDULER_JOB_KEY)
        .agg(
            F.count("*").alias("due_runs"),
            F.count(missed_at).alias("missed_runs"),
            F.min(missed_at).alias("first_missed_at"),
            F.max(missed_at).alias("last_missed_at"),
        )
    )
