"""Combine the session reports into one row per session sample."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.times import timestamp_lit, seconds_between
from fleetvitals.operators.sessions.activity import (
    blocker_instance,
    deduplicate_samples,
)
from fleetvitals.sources.schemas import POLL_KEY, SAMPLE_KEY, SESSION_KEY

_STATE_COLUMNS = "con_name username status sql_id event seconds_in_wait blocking_instance blocking_session".split()


def build_session_lines(
    samples: DataFrame, reports: Mapping[str, DataFrame], as_of: datetime
) -> DataFrame:
    """Enrich each sample with its age, waiter count and metrics from `reports`, which is keyed by report name."""
    blocker_columns = blocker_instance().alias("inst_id"), F.col(
        "blocking_session"
    ).alias("sid")
    metric_dfs = [
        reports["blocking_sessions"].select(
            *POLL_KEY, *blocker_columns, F.lit(True).alias("awaited")
        ),
        reports["active_sessions"].select(*SAMPLE_KEY, F.lit(True).alias("working")),
        reports["top_cpu_sessions"].select(*SAMPLE_KEY, "cpu_rank"),
        reports["high_elapsed_sql"].select(*SAMPLE_KEY, "list_rank"),
        reports["temp_sessions"].select(*SAMPLE_KEY, "temp_mb"),
        reports["undo_sessions"].select(*SAMPLE_KEY, "used_urec"),
        reports["parallel_sessions"].select(*SAMPLE_KEY, "px_role"),
    ]
    aggregates = {
        "waiters": F.count("awaited"),
        "is_working": F.bool_or("working"),
        "cpu_rank": F.min("cpu_rank"),
        "elapsed_rank": F.min("list_rank"),
        "temp_mb": F.sum("temp_mb"),
        "undo_records": F.sum("used_urec"),
        # 'QC' sorts after '(Slave)', so a session with both roles is reported as the coordinator.
        "px_role": F.max("px_role"),
    }
    all_metrics = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    per_sample = all_metrics.groupBy(*SAMPLE_KEY).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    enriched = deduplicate_samples(samples, "serial_no", *_STATE_COLUMNS).join(
        per_sample, list(SAMPLE_KEY), "left"
    )
    age = seconds_between(F.col("sample_ts"), timestamp_lit(as_of)).alias("age_s")
    return enriched.select(
        *SESSION_KEY, "sample_ts", age, *_STATE_COLUMNS, *aggregates
    ).fillna({"waiters": 0, "is_working": False})
