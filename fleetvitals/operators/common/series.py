"""Running aggregates over ordered groups of any size.

A window function processes a whole group in one task. These helpers split each group into ordered
chunks, process the chunks independently, and combine only one summary row per chunk.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetvitals.functions.numbers import coalesce_zero
from fleetvitals.functions.times import time_bucket_index
from fleetvitals.operators.common.groups import MAX_ROWS_PER_TASK, has_oversized_group
from fleetvitals.operators.common.joins import lookup_join
from fleetvitals.scratch import checkpoint_dataframe

# Chunk size when ordering by a counter, such as a sequence number.
NUMBERS_PER_CHUNK = 1 << 14


class Fold(NamedTuple):
    """An aggregate of `value` that can also merge its own partial results: sum, min or max."""

    aggregate: Callable[[Column | str], Column]
    value: Column


def aggregate_preceding_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    chunk_id: Column,
    **aggs: Fold
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows in the group; null if there are none.

    `chunk_id` must be non-decreasing in `order`. `rows` is read twice.
    """
    chunked = rows.withColumns(
        {"_chunk": chunk_id, **{name: agg.value for name, agg in aggs.items()}}
    )

    def apply_window(
        df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return df.withColumns(
            {name: agg.aggregate(name).over(window) for name, agg in aggs.items()}
        )

    summaries = chunked.groupBy(*keys, "_chunk").agg(
        *(agg.aggregate(name).alias(name) for name, agg in aggs.items())
    )
    # Prepend a seed row to each chunk that carries the aggregate of all preceding chunks.
    seed_rows = apply_window(summaries, keys, ["_chunk"]).withColumn(
        "_head", F.lit(True)
    )
    seeded = chunked.withColumn("_head", F.lit(False)).unionByName(
        seed_rows, allowMissingColumns=True
    )
    result = apply_window(seeded, [*keys, "_chunk"], [F.desc("_head"), *order])
    return result.filter(~F.col("_head")).drop("_chunk", "_head")


def aggregate_earlier_rows(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    ties: Sequence[Column | str] = (),
    **aggs: Fold
) -> DataFrame:
    """Aggregate over each group's earlier rows, including same-time rows that `ties` sorts before the current one."""
    return aggregate_preceding_rows(
        rows, keys, [time_col, *ties], time_bucket_index(F.col(time_col)), **aggs
    )


def aggregate_later_rows(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    ties: Sequence[Column | str] = (),
    **aggs: Fold
) -> DataFrame:
    """Aggregate over each group's later rows, including same-time rows that `ties` sorts before the current one."""
    return aggregate_preceding_rows(
        rows,
        keys,
        [F.desc(time_col), *ties],
        -time_bucket_index(F.col(time_col)),
        **aggs
    )


def with_previous_row(
    rows: DataFrame, keys: Sequence[str], time_col: str, *columns: str
) -> DataFrame:
    """Add the struct `previous` with the preceding row's time and `columns`. Times must be unique within a group."""
    current_row = F.struct(time_col, *columns)
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(time_col)
    prev_row = F.lag(current_row).over(chunk_window)
    next_time = F.lead(time_col).over(chunk_window)
    # Move each hour's first and last row to a shared null chunk, where a second lag fills in the chunk boundaries.
    return (
        rows.withColumn("_chunk", time_bucket_index(F.col(time_col)))
        .withColumns(
            {
                "previous": prev_row,
                "_chunk": F.when(
                    prev_row.isNotNull() & next_time.isNotNull(), F.col("_chunk")
                ),
            }
        )
        .withColumn("previous", F.coalesce("previous", prev_row))
        .drop("_chunk")
    )


def _with_range_partitioned_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number rows using range partitions as evenly sized chunks, for orderings that have no natural chunks."""
    # Range boundaries are sampled, so checkpoint to fix them before the data is read twice.
    partitioned = checkpoint_dataframe(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    counted = aggregate_preceding_rows(
        partitioned, keys, order, F.col("_range"), **{output_col: Fold(F.sum, F.lit(1))}
    )
    return counted.withColumn(output_col, coalesce_zero(output_col) + 1).drop("_range")


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
    max_task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Number each group's rows from 1, using a plain window if all groups are small and range partitions otherwise."""
    if has_oversized_group(rows, keys, max_task_rows):
        return _with_range_partitioned_row_number(rows, keys, order, output_col)
    return rows.withColumn(
        output_col,
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("bigint"),
    )


def with_median_and_mad(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tie: str,
    max_task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Add each group's `size` and the exact `median` and median absolute deviation (`mad`) of `value_col`.

    `tie` must be unique within a group; `value_col` and the keys must not be null. Small groups use
    a window. If any group is large, the medians are found with range-partitioned row numbers.
    """
    rows = checkpoint_dataframe(rows)
    abs_deviation = F.abs(F.col(value_col) - F.col("median"))
    if not has_oversized_group(rows, keys, max_task_rows):
        window = Window.partitionBy(*keys)
        with_stats = rows.withColumns(
            {
                "size": F.count("*").over(window),
                "median": F.median(value_col).over(window),
            }
        )
        return with_stats.withColumn("mad", F.median(abs_deviation).over(window))

    def with_median(df: DataFrame, expr: Column, output_col: str) -> DataFrame:
        ranked = _with_range_partitioned_row_number(
            df.withColumn(output_col, expr), keys, [output_col, tie], "_place"
        )
        middle_rows = ranked.filter(F.abs(2 * F.col("_place") - F.col("size") - 1) <= 1)
        return lookup_join(
            df,
            middle_rows.groupBy(*keys).agg(F.avg(output_col).alias(output_col)),
            keys,
            [tie],
        )

    group_sizes = rows.groupBy(*keys).agg(F.count("*").alias("size"))
    with_stats = with_median(
        lookup_join(rows, group_sizes, keys, [tie]), F.col(value_col), "median"
    )
    return with_median(checkpoint_dataframe(with_stats), abs_deviation, "mad")
