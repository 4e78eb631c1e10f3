"""Verify candidate pairs from any locality-sensitive hash (LSH) and cluster them into connected components.

Exact duplicates are merged first. The minimum id in a bucket is its leader, and all buckets with
the same leader form a candidate group. Similar items share many buckets but few leaders, so their
content is shuffled once or twice instead of once per bucket. A pair that appears under several
leaders is counted only under the smallest.

A very large group usually consists of near-duplicates. Items within half the threshold distance of
its centroid form its core. By the triangle inequality they are all linked to each other, so their
links are counted without pairwise comparison; only the remaining pairs are compared in tiles.
"""

from collections.abc import Iterator
from functools import reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.llm.common.arrays import from_list_array
from fleetvitals.llm.common.corpus import split_by_bloom_filter
from fleetvitals.llm.common.tasks import (
    Batches,
    Columns,
    MaterializeFn,
    map_batches,
    rebatch_by_group,
    workspace,
)
from fleetvitals.llm.common.tiles import (
    block_fill_fraction,
    build_comparison_mask,
    partition_by_tile,
    find_oversized_groups,
    pairwise_intersection_sizes,
    tiled,
    union_pairs,
)
from fleetvitals.operators.common.graphs import find_connected_components
from fleetvitals.operators.common.groups import top_n_per_group
from fleetvitals.scratch import spilled

SIGNATURE_SCHEMA = "id bigint, fingerprint binary, bytes bigint, buckets array<bigint>"

# Maximum block size within a candidate group, in items and in content bytes.
BLOCK_ROWS = 1024
BLOCK_BYTES = 4 << 20
# Small tiles are batched together for comparison.
_PANEL_ROWS = 32
_CENTROID_SAMPLE_SIZE = 15


class Similarity(Protocol):
    """A distance metric and threshold for comparing item contents."""

    def linked(self, contents: pa.Array) -> np.ndarray:
        """Return a boolean matrix of the item pairs that are within the threshold distance."""

    def central(self, contents: pa.Array, sample: pa.Array) -> np.ndarray:
        """Return a mask of the items within half the threshold distance of a centroid derived only from `sample`."""


def _find_bucket_leaders(
    distinct_items: DataFrame, materialize: MaterializeFn
) -> DataFrame:
    """Return the items that share a bucket with another item, with those buckets' `leaders` in ascending order."""
    item_buckets = distinct_items.select("id", F.explode("buckets").alias("bucket"))
    buckets = item_buckets.groupBy("bucket").agg(
        F.min("id").alias("leader"), F.count("*").alias("members")
    )
    # Materialize so that both join sides are plain shuffles, which lets Spark split skewed keys.
    shared_buckets = materialize(buckets.filter("members > 1").drop("members"))
    leaders = (
        item_buckets.join(shared_buckets, "bucket")
        .groupBy("id")
        .agg(F.sort_array(F.collect_set("leader")).alias("leaders"))
    )
    return leaders.join(distinct_items.select("id", "copies", "bytes"), "id")


def _explode_memberships(items: DataFrame) -> DataFrame:
    """Explode to one row per item and `leader`, with the item's smaller leaders in `earlier`."""
    members = items.select("*", F.posexplode("leaders").alias("place", "leader"))
    extra_cols = {
        "earlier": F.slice("leaders", 1, F.col("place")),
        "settled": F.lit(False),
    }
    return members.withColumns(extra_cols).drop("leaders", "place")


def _find_cores(
    members: DataFrame,
    oversized_groups: DataFrame,
    contents: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Return the items near the centroid of their first oversized group, with that group's leader as `core`."""

    def select_core_items(batches: Batches) -> Iterator[Columns]:
        for tile in rebatch_by_group(batches, "tile", 1):
            items = tile.filter(tile["draw"].is_null())
            sample = tile.filter(tile["draw"].is_valid())
            if len(items):
                core_items = items.filter(
                    similarity.central(items["content"], sample["content"])
                )
                yield {
                    "id": core_items["id"],
                    "copies": core_items["copies"],
                    "core": core_items["leader"],
                }

    candidates = top_n_per_group(
        members.select("id", "copies", "leader").join(oversized_groups, "leader"),
        ["id"],
        ["leader"],
        1,
        "rank",
    )
    # Every block of a group gets the same sample, so all compute the same centroid. Each sampled item has the
    # minimum hash in its own hash bucket of the group, so no task receives all of a group's candidates.
    sample_hash = F.xxhash64("id", "leader")
    sample_buckets = candidates.groupBy(
        "leader",
        "blocks",
        F.pmod(sample_hash, F.lit(_CENTROID_SAMPLE_SIZE)).alias("draw"),
    )
    sample = sample_buckets.agg(F.min_by("id", sample_hash).alias("id"))
    block_assignments = candidates.withColumn(
        "block", F.pmod(F.xxhash64("id"), "blocks")
    ).unionByName(
        sample.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        ),
        allowMissingColumns=True,
    )
    tiles = block_assignments.select(
        "id", "copies", "leader", "draw", F.xxhash64("leader", "block").alias("tile")
    )
    return map_batches(
        partition_by_tile(tiles.join(contents, "id"), "id"),
        select_core_items,
        "id bigint, copies bigint, core bigint",
    )


def _mark_resolved_cores(
    items: DataFrame, cores: DataFrame, materialize: MaterializeFn
) -> DataFrame:
    """Rebuild the group memberships, marking the members of each group's largest core as `settled`."""
    members = _explode_memberships(items.join(cores.drop("copies"), "id", "left"))
    largest_cores = materialize(
        members.dropna(subset="core")
        .groupBy("leader")
        .agg(F.mode("core").alias("largest"))
    )
    # Treat the core as an earlier leader so that tiles do not double-count its pairs.
    core_marker = F.array_compact(
        F.array(F.when(F.col("core").isNotNull(), F.xxhash64("core")))
    )
    in_largest_core = (F.col("core") == F.col("largest")).eqNullSafe(True)
    joined = members.join(largest_cores, "leader", "left")
    return joined.withColumns(
        {"earlier": F.concat("earlier", core_marker), "settled": in_largest_core}
    )


def _count_core_links(cores: DataFrame, materialize: MaterializeFn) -> DataFrame:
    totals = materialize(
        cores.groupBy("core").agg(
            F.sum("copies").alias("total"), F.min("id").alias("least")
        )
    )
    return cores.join(totals, "core").select(
        "id", (F.col("total") - F.col("copies")).alias("links"), "least"
    )


def _count_tile_links(
    tile_assignments: DataFrame, contents: DataFrame, similarity: Similarity
) -> DataFrame:
    def compare_tiles(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_group(batches, "tile", _PANEL_ROWS):
            similar_pairs = build_comparison_mask(batch) & similarity.linked(
                batch["content"]
            )
            new_pairs = similar_pairs & (
                pairwise_intersection_sizes(*from_list_array(batch["earlier"])) == 0
            )
            has_links = new_pairs.any(axis=1)
            if has_links.any():
                ids = batch["id"].to_numpy()
                roots = np.arange(len(batch))
                union_pairs(roots, *np.nonzero(np.triu(similar_pairs)))
                link_counts = new_pairs[has_links] @ batch["copies"].to_numpy()
                yield {
                    "id": ids[has_links],
                    "links": link_counts,
                    "least": ids[roots[has_links]],
                }

    with_content = tile_assignments.select(
        "id", "copies", "earlier", "tile", "side"
    ).join(contents, "id")
    return map_batches(
        partition_by_tile(with_content, "id"),
        compare_tiles,
        "id bigint, links bigint, least bigint",
    )


def _find_links(
    items: DataFrame,
    contents: DataFrame,
    similarity: Similarity,
    block_rows: int,
    materialize: MaterializeFn,
) -> DataFrame:
    """Return, per item and tile or core, its `links` count including duplicates and the minimum connected id, `least`."""
    members = _explode_memberships(items)
    fill_fraction = block_fill_fraction("bytes", block_rows, BLOCK_BYTES)
    core_links = []
    oversized_groups = materialize(
        find_oversized_groups(members, "leader", fill_fraction)
    )
    if not oversized_groups.isEmpty():
        cores = materialize(
            _find_cores(members, oversized_groups, contents, similarity)
        )
        core_links.append(_count_core_links(cores, materialize))
        members = _mark_resolved_cores(items, cores, materialize)
        oversized_groups = materialize(
            find_oversized_groups(members, "leader", fill_fraction)
        )
    return reduce(
        DataFrame.union,
        core_links,
        _count_tile_links(
            tiled(members, oversized_groups, "leader", ["id"]), contents, similarity
        ),
    )


def _aggregate_link_results(
    distinct_items: DataFrame, links: DataFrame, classes: DataFrame
) -> DataFrame:
    """Return `n_links` and `class_id` per `fingerprint`. Uses a union and one aggregation so no input is broadcast."""
    combined = (
        distinct_items.select("id", "fingerprint", (F.col("copies") - 1).alias("links"))
        .unionByName(links.select("id", "links"), allowMissingColumns=True)
        .unionByName(classes.withColumnRenamed("node", "id"), allowMissingColumns=True)
    )
    aggregated = combined.groupBy("id").agg(
        F.max("fingerprint").alias("fingerprint"),
        F.sum("links").alias("n_links"),
        F.min("leader").alias("leader"),
    )
    return aggregated.select(
        "fingerprint", "n_links", F.coalesce("leader", "id").alias("class_id")
    )


def cluster_by_similarity(
    signatures: DataFrame, contents: DataFrame, similarity: Similarity, block_rows: int
) -> DataFrame:
    """Return `id`, `n_links` and `class_id` (the minimum id in the connected component) for each row of `signatures`.

    `signatures` follows `SIGNATURE_SCHEMA`. Items with equal fingerprints are exact duplicates and
    are linked to each other; items with a null fingerprint have no links. `contents` has one row
    per `id`, with its `content`.
    """
    with workspace(signatures.sparkSession) as materialize:
        signatures = materialize(signatures)
        comparable = signatures.filter(F.col("fingerprint").isNotNull())
        distinct_items = materialize(
            comparable.groupBy("fingerprint").agg(
                F.min("id").alias("id"),
                F.count("*").alias("copies"),
                F.max("bytes").alias("bytes"),
                F.first("buckets").alias("buckets"),
            )
        )
        candidates = materialize(_find_bucket_leaders(distinct_items, materialize))
        candidate_contents, _ = split_by_bloom_filter(contents, candidates, "id")
        links = materialize(
            _find_links(
                candidates,
                materialize(candidate_contents),
                similarity,
                block_rows,
                materialize,
            )
        )
        components = find_connected_components(
            links.select(F.col("id").alias("a"), F.col("least").alias("b"))
        )
        link_results = _aggregate_link_results(distinct_items, links, components)
        clustered = comparable.join(link_results, "fingerprint").select(
            "id", "n_links", "class_id"
        )
        singletons = signatures.filter(F.col("fingerprint").isNull()).select(
            "id", F.lit(0), "id"
        )
        return spilled(clustered.union(singletons))
