"""Tiled pairwise comparison within candidate groups of any size.

A large group is split into blocks, and each pair of blocks forms a tile that one task compares as a
matrix. Tasks return at most one row per member, so pairs are never shuffled or collected.

Members flagged as `settled` do not need to be compared with each other. They go into separate blocks
with no tiles between them, so the cost of an almost entirely `settled` group is linear in its size.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.llm.common.arrays import (
    lengths_to_row_indices,
    run_starts,
    sorted_distinct,
)

# Ensures that a ratio exactly at the threshold passes despite floating-point rounding.
TOLERANCE = 1e-9
_MAX_MATRIX_CELLS = 1 << 22


def block_fill_fraction(size_col: str, block_rows: int, block_size: int) -> Column:
    """Return the fraction of a block a member fills, by row count or `size_col`, whichever is larger, capped at 0.5."""
    return F.least(
        F.lit(0.5), F.greatest(F.lit(1 / block_rows), F.col(size_col) / block_size)
    )


def find_oversized_groups(
    members: DataFrame, group: str, fill_fraction: Column
) -> DataFrame:
    """Return the groups that exceed one block, with their total `blocks` and the `open_blocks` for non-`settled` members."""
    group_sizes = members.groupBy(group).agg(
        F.sum(F.when(F.col("settled"), 0).otherwise(fill_fraction)).alias("open"),
        F.sum(F.when(F.col("settled"), fill_fraction).otherwise(0)).alias("closed"),
    )
    num_blocks = (F.ceil("open") + F.ceil("closed")).alias("blocks")
    return group_sizes.filter("open + closed > 1").select(
        group, num_blocks, F.ceil("open").alias("open_blocks")
    )


def tiled(
    members: DataFrame, large: DataFrame, group: str, identity: list[str]
) -> DataFrame:
    """Explode each member to one row per tile, replacing `group` with the `tile` id and the member's `side` in it.

    Unless both are `settled`, two members of a group share exactly one tile in which their sides sum
    to 0. Blocks are assigned by hashing the `identity` columns, so task retries are deterministic.
    """
    in_settled_block = F.col("settled") & F.col("blocks").isNotNull()
    num_blocks, num_open_blocks = (
        F.coalesce(name, F.lit(1)) for name in ("blocks", "open_blocks")
    )
    member_hash = F.xxhash64(*identity)
    other_block = F.col("other_block")
    own_block = F.when(
        in_settled_block,
        num_open_blocks + F.pmod(member_hash, num_blocks - num_open_blocks),
    ).otherwise(F.pmod(member_hash, num_open_blocks))
    num_tiles = F.when(in_settled_block, num_open_blocks).otherwise(num_blocks)
    members_to_compare = members.join(large, group, "left").filter(num_tiles > 0)
    return members_to_compare.withColumn(
        "other_block", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    ).select(
        *(name for name in members.columns if name != group),
        F.xxhash64(
            group, F.least(own_block, other_block), F.greatest(own_block, other_block)
        ).alias("tile"),
        F.signum(own_block - other_block).cast("tinyint").alias("side"),
    )


def partition_by_tile(tile_assignments: DataFrame, *sort_cols: str) -> DataFrame:
    """Repartition by tile and sort the rows of each tile by `sort_cols`."""
    return tile_assignments.repartition("tile").sortWithinPartitions("tile", *sort_cols)


def build_comparison_mask(batch: pa.RecordBatch) -> np.ndarray:
    """Return a boolean matrix of the row pairs to compare in a batch of complete tiles."""
    tiles = batch["tile"].to_numpy()
    sides = batch["side"].to_numpy()
    mask = (tiles[:, None] == tiles) & (sides[:, None] == -sides)
    np.fill_diagonal(mask, False)
    return mask


def pairwise_intersection_sizes(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Count the distinct values shared by each pair of ragged rows. The diagonal holds each row's distinct count."""
    num_rows = len(lengths)
    codes, row_indices = np.divmod(
        sorted_distinct(
            pd.factorize(values)[0] * num_rows + lengths_to_row_indices(lengths)
        ),
        num_rows,
    )
    set_sizes = np.bincount(row_indices, minlength=num_rows)
    # Only values that occur in more than one row need a column in the incidence matrix.
    rows_per_value = np.diff(run_starts(codes), append=len(codes))
    row_indices = row_indices[np.repeat(rows_per_value > 1, rows_per_value)]
    col_indices = lengths_to_row_indices(rows_per_value[rows_per_value > 1])
    intersections = np.zeros((num_rows, num_rows), np.int32)
    chunk_width = max(1, _MAX_MATRIX_CELLS // num_rows)
    for first_col in range(0, np.count_nonzero(rows_per_value > 1), chunk_width):
        start, end = np.searchsorted(col_indices, [first_col, first_col + chunk_width])
        incidence = np.zeros(
            (col_indices[end - 1] - first_col + 1, num_rows), np.float32
        )
        incidence[col_indices[start:end] - first_col, row_indices[start:end]] = 1
        intersections += (incidence.T @ incidence).astype(np.int32)
    np.fill_diagonal(intersections, set_sizes)
    return intersections


def jaccard_threshold_mask(
    values: np.ndarray, lengths: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a boolean matrix of the ragged row pairs whose Jaccard similarity, as sets, is at least `threshold`."""
    intersections = pairwise_intersection_sizes(values, lengths)
    set_sizes = intersections.diagonal()
    return (
        intersections
        >= threshold * (set_sizes[:, None] + set_sizes - intersections) - TOLERANCE
    )


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's sets in place (union-find), so `roots` still maps every row to the minimum index in its set."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
