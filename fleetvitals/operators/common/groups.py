"""Helpers for selecting rows within groups and exploding a poll's array columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum group size to process in a single task.
MAX_ROWS_PER_TASK = 200_000


def has_oversized_group(df: DataFrame, keys: Sequence[str], limit: int) -> bool:
    """Return whether any group has more than `limit` rows. Triggers a Spark job that reads only the key columns."""
    return df.groupBy(*keys).count().filter(F.col("count") > limit).count() > 0


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the limit in every input task before the shuffle, so a skewed group stays small.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def newest(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the latest row for each key, ordered by `time_col`."""
    return top_n_per_group(df, keys, [F.desc(time_col)], 1, "_age").drop("_age")


def get_latest_polls(database_polls: DataFrame) -> DataFrame:
    return newest(database_polls, ["db_id"], "polled_at")


def explode_latest_entries(
    database_polls: DataFrame, array_col: str, *poll_columns: str
) -> DataFrame:
    """Explode `array_col` from each database's latest poll into rows, keeping `db_id` and `poll_columns`."""
    return get_latest_polls(database_polls).select(
        "db_id", *poll_columns, F.inline(array_col)
    )


def with_total_rows(
    details: DataFrame, keys: Sequence[str], measures: Sequence[str], **labels: object
) -> DataFrame:
    """Append a total row per key with the summed measures and the given labels; its other columns are null."""
    totals = details.groupBy(*keys).agg(
        *(F.sum(measure).alias(measure) for measure in measures)
    )
    labelled = totals.withColumns(
        {name: F.lit(value) for name, value in labels.items()}
    )
    return details.unionByName(labelled, allowMissingColumns=True)
