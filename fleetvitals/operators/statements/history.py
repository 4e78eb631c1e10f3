"""Statement performance over time, computed from the per-snapshot deltas in the workload history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetvitals.functions.numbers import (
    MICROS_PER_SECOND,
    coalesce_zero,
    percent,
    sum_or_zero,
)
from fleetvitals.functions.text import truncate_column
from fleetvitals.operators.common.groups import top_n_per_group
from fleetvitals.operators.common.joins import lookup_join
from fleetvitals.operators.common.series import with_median_and_mad
from fleetvitals.operators.statements.cache import statement_texts
from fleetvitals.operators.statements.snapshots import (
    activity_date,
    get_root_histories,
    get_snapshot_begin_times,
)
from fleetvitals.sources.schemas import HISTORY, SNAPSHOT_KEY, STATEMENT_INTERVAL_KEY

STATEMENT_KEY = (*HISTORY, "con_dbid", "sql_id")

# Maps each aggregate column to the delta column it sums.
MEASURES = {
    "executions": "executions_delta",
    "rows_processed": "rows_processed_delta",
    "elapsed_us": "elapsed_time_delta",
    "buffer_gets": "buffer_gets_delta",
}


def deduplicate_intervals(sqlstats: DataFrame, *columns: str) -> DataFrame:
    """Select the interval key and the given columns, and drop duplicate rows."""
    return sqlstats.select(*STATEMENT_INTERVAL_KEY, *columns).distinct()


def get_timed_intervals(sqlstats: DataFrame) -> DataFrame:
    """Return the distinct intervals with at least one execution and a non-null elapsed time."""
    timed = sqlstats.filter(
        (F.col("executions_delta") > 0) & F.col("elapsed_time_delta").isNotNull()
    )
    return deduplicate_intervals(timed, "executions_delta", "elapsed_time_delta")


def build_measure_aggregates() -> list[Column]:
    return [sum_or_zero(delta).alias(total) for total, delta in MEASURES.items()]


def _seconds_per_execution() -> Column:
    return F.sum("elapsed_time_delta") / F.sum("executions_delta") / MICROS_PER_SECOND


def sql_exec_history(
    sqlstats: DataFrame, snapshots: DataFrame, sql_id: str | None = None
) -> DataFrame:
    """Return the plan, executions, elapsed time and logical reads of executed statements per snapshot and instance."""
    if sql_id is not None:
        sqlstats = sqlstats.filter((F.col("sql_id") == sql_id) & F.lit(sql_id != ""))
    executed = sqlstats.filter(F.col("executions_delta") > 0).join(
        get_snapshot_begin_times(snapshots), list(SNAPSHOT_KEY)
    )
    # The join already co-locates duplicates, so deduplicating afterwards avoids a second shuffle.
    return deduplicate_intervals(
        executed, "begin_interval_time", *MEASURES.values()
    ).select(
        *STATEMENT_INTERVAL_KEY,
        "begin_interval_time",
        F.col("executions_delta").alias("executions"),
        F.col("rows_processed_delta").alias("rows_processed"),
        (
            F.col("elapsed_time_delta") / F.col("executions_delta") / MICROS_PER_SECOND
        ).alias("avg_elapsed_s"),
        (F.col("buffer_gets_delta") / F.col("executions_delta")).alias(
            "avg_logical_reads"
        ),
    )


def find_plan_regressions(sqlstats: DataFrame, factor: float = 2.0) -> DataFrame:
    """Find statements whose current plan is at least `factor` times as slow as the fastest other plan they have used."""
    if factor <= 1:
        raise ValueError("factor must be greater than 1")
    plans = (
        get_timed_intervals(sqlstats.filter(F.col("plan_hash_value") != 0))
        .groupBy(*STATEMENT_KEY, F.col("plan_hash_value").alias("plan"))
        .agg(
            F.max("snap_id").alias("last_snap"),
            F.min("snap_id").alias("first_snap"),
            _seconds_per_execution().alias("cost"),
        )
    )
    plan_comparison = plans.groupBy(*STATEMENT_KEY).agg(
        F.max(F.struct("last_snap", "first_snap", "plan", "cost")).alias("current"),
        F.min(F.struct("cost", "plan")).alias("best"),
    )
    # No need to exclude the current plan from `best`: if it is the fastest, it cannot pass this filter.
    is_regression = (F.col("best.cost") > 0) & (
        F.col("current.cost") >= factor * F.col("best.cost")
    )
    return plan_comparison.filter(is_regression).select(
        *STATEMENT_KEY,
        F.col("current.plan").alias("current_plan"),
        F.col("best.plan").alias("best_plan"),
        F.col("current.first_snap").alias("since_snap"),
        F.col("current.cost").alias("current_s"),
        F.col("best.cost").alias("best_s"),
        (F.col("current.cost") / F.col("best.cost")).alias("slowdown"),
    )


def detect_latency_anomalies(
    sqlstats: DataFrame, min_score: float = 6.0, min_snapshots: int = 10
) -> DataFrame:
    """Find snapshots in which a statement's latency was abnormally high.

    `score` is the distance above the statement's median latency, in median absolute deviations (MAD).
    Unlike mean and standard deviation, median and MAD are robust to the outliers being detected.
    """
    per_snapshot = get_timed_intervals(sqlstats).groupBy(*STATEMENT_KEY, "snap_id")
    latencies = per_snapshot.agg(_seconds_per_execution().alias("latency_s"))
    return (
        with_median_and_mad(latencies, STATEMENT_KEY, "latency_s", tie="snap_id")
        .withColumn(
            "score", F.try_divide(F.col("latency_s") - F.col("median"), F.col("mad"))
        )
        .filter((F.col("size") >= min_snapshots) & (F.col("score") > min_score))
        .select(
            *latencies.columns,
            F.col("median").alias("median_s"),
            F.col("mad").alias("mad_s"),
            "score",
        )
    )


def rank_fleet_statements(
    sqlstats: DataFrame,
    snapshots: DataFrame,
    database_polls: DataFrame,
    cursors: DataFrame,
    limit: int = 20,
) -> DataFrame:
    """Return each day's top statements by fleet-wide elapsed time, with their share of the daily total."""
    root_histories = get_root_histories(database_polls)
    root_snapshots = lookup_join(
        get_snapshot_begin_times(snapshots),
        root_histories,
        HISTORY,
        ["snap_id"],
        "left_semi",
    )
    intervals = deduplicate_intervals(
        sqlstats, "elapsed_time_delta", "executions_delta"
    ).join(root_snapshots, list(SNAPSHOT_KEY))
    per_database = intervals.groupBy(activity_date(), "sql_id", "db_id").agg(
        sum_or_zero("elapsed_time_delta").alias("elapsed_us"),
        sum_or_zero("executions_delta").alias("executions"),
    )
    # Grouping sets emit the daily total as a row with a null sql_id, so the history is aggregated only once.
    totals = per_database.groupingSets(
        [["activity_date", "sql_id"], ["activity_date"]], "activity_date", "sql_id"
    ).agg(
        F.sum("elapsed_us").alias("elapsed_us"),
        F.sum("executions").alias("executions"),
        F.count("*").alias("database_count"),
    )
    total_first_order = [F.col("sql_id").isNotNull(), F.desc("elapsed_us"), "sql_id"]
    day_total = F.first("elapsed_us").over(
        Window.partitionBy("activity_date").orderBy("place")
    )
    top_statements = (
        top_n_per_group(
            totals, ["activity_date"], total_first_order, limit + 1, "place"
        )
        .withColumn("pct_of_day", percent(F.col("elapsed_us"), day_total))
        .filter(F.col("place") > 1)
    )
    # Truncate first to avoid shuffling the full SQL text; the minimum prefix equals the prefix of the minimum text.
    sql_prefixes = statement_texts(
        cursors.select("sql_id", truncate_column("sql_fulltext", 75))
    )
    return top_statements.join(sql_prefixes, "sql_id", "left").select(
        "activity_date",
        (F.col("place") - 1).alias("day_rank"),
        "sql_id",
        "elapsed_us",
        "executions",
        "database_count",
        "pct_of_day",
        F.col("sql_fulltext").alias("sql_text"),
    )


def compute_instance_load_balance(
    snapshots: DataFrame, sqlstats: DataFrame
) -> DataFrame:
    """Measure elapsed-time skew across a cluster's instances per snapshot; an `imbalance` of 1 means an even load."""
    loads = (
        deduplicate_intervals(sqlstats, "elapsed_time_delta")
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.sum("elapsed_time_delta").alias("load"))
    )
    instances = (
        snapshots.select(*SNAPSHOT_KEY)
        .distinct()
        .join(loads, list(SNAPSHOT_KEY), "left")
    )
    clusters = instances.groupBy(*HISTORY, "snap_id").agg(
        F.count("*").alias("instance_count"),
        sum_or_zero("load").alias("elapsed_us"),
        F.min_by(
            "instance_number", F.struct(-coalesce_zero("load"), "instance_number")
        ).alias("busiest_instance"),
        F.try_divide(F.max(coalesce_zero("load")), F.avg(coalesce_zero("load"))).alias(
            "imbalance"
        ),
    )
    return clusters.filter(F.col("instance_count") > 1)


def get_top_statement_per_snapshot(sqlstats: DataFrame) -> DataFrame:
    """Return the statement with the highest elapsed time per snapshot, as `top_sql_id` and `top_elapsed_us`."""
    group_keys = [*HISTORY, "snap_id"]
    totals = (
        deduplicate_intervals(sqlstats, "elapsed_time_delta")
        .groupBy(*group_keys, F.col("sql_id").alias("top_sql_id"))
        .agg(sum_or_zero("elapsed_time_delta").alias("top_elapsed_us"))
    )
    return top_n_per_group(
        totals, group_keys, [F.desc("top_elapsed_us"), "top_sql_id"], 1, "place"
    ).drop("place")
