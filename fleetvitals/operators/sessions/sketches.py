"""Approximate fleet-wide aggregates using fixed-size sketches that are built per task and merged by Spark."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.operators.sessions.activity import (
    deduplicate_samples,
    is_active,
    sample_date,
)
from fleetvitals.sources.schemas import SESSION_KEY

QUANTILES = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# 2^14 registers give a standard error of 0.8 percent.
HLL_PRECISION = 14
# Keeps the count error of the frequent-items sketch below 0.02 percent of all samples.
MAX_TRACKED_STATEMENTS = 20_000

_SKETCH_KEYS = {
    "sessions": SESSION_KEY,
    "statements": ("sql_id",),
    "machines": ("machine",),
}


def estimate_wait_percentiles(samples: DataFrame) -> DataFrame:
    """Estimate percentiles of seconds in wait per day and event. The count and maximum are exact."""
    waits = deduplicate_samples(
        samples.filter(is_active() & (F.col("seconds_in_wait") >= 0)),
        "wait_class",
        "event",
        "seconds_in_wait",
    )
    summary = waits.groupBy(sample_date(), "wait_class", "event").agg(
        F.count("*").alias("samples"),
        F.max("seconds_in_wait").alias("max_s"),
        F.percentile_approx(
            "seconds_in_wait", list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    return summary.withColumns(
        {name: F.col("quantiles")[i] for i, name in enumerate(QUANTILES)}
    ).drop("quantiles")


def build_daily_sketches(samples: DataFrame) -> DataFrame:
    """Build daily HyperLogLog sketches of distinct sessions, statements and client machines."""

    def build_sketch(columns: tuple[str, ...]) -> Column:
        # Hash first so that composite keys and empty strings are counted; the sketch accepts neither directly.
        return F.hll_sketch_agg(
            F.when(F.col(columns[0]).isNotNull(), F.xxhash64(*columns)), HLL_PRECISION
        )

    return samples.groupBy(sample_date()).agg(
        *(build_sketch(columns).alias(name) for name, columns in _SKETCH_KEYS.items())
    )


def merge_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Merge sketches into one row per day. Values shared by several sketches count once, so this is idempotent."""
    return daily_sketches.groupBy("sample_date").agg(
        *(F.hll_union_agg(name).alias(name) for name in _SKETCH_KEYS)
    )


def estimate_distinct_counts(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per day, plus an overall row with a null date."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in _SKETCH_KEYS
    ]
    per_day = daily_sketches.groupBy("sample_date").agg(*estimates)
    return per_day.unionByName(daily_sketches.agg(*estimates), allowMissingColumns=True)


def find_heavy_hitter_statements(
    samples: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Find statements with at least `min_share` of the fleet's active samples, in one pass and fixed memory."""
    active_samples = deduplicate_samples(
        samples.filter(is_active() & F.col("sql_id").isNotNull()), "sql_id"
    )
    top_k = F.call_function(
        "approx_top_k",
        "sql_id",
        F.lit(ceil(1 / min_share)),
        F.lit(MAX_TRACKED_STATEMENTS),
    )
    return (
        active_samples.agg(top_k.alias("leaders"), F.count("*").alias("total_samples"))
        .select(
            F.inline("leaders").alias("sql_id", "estimated_samples"), "total_samples"
        )
        .filter(F.col("estimated_samples") >= min_share * F.col("total_samples"))
    )
