"""Near-duplicate embedding detection using cross-polytope LSH (Andoni et al., 2015).

Each vector is pseudo-randomly rotated by three rounds of random sign flips and a fast Hadamard
transform. The index and sign of its largest-magnitude coordinate identify the nearest cross-polytope
vertex. A bucket key combines the vertices from several rotations, and multi-probe LSH also assigns
each vector to its next-closest buckets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.llm.common.arrays import (
    GOLDEN_RATIO,
    to_list_array,
    chunk_by_weight,
    from_list_array,
    mix64,
    pad_rows,
)
from fleetvitals.llm.common.corpus import deduplicate_by_id
from fleetvitals.llm.common.linking import (
    BLOCK_ROWS,
    SIGNATURE_SCHEMA,
    cluster_by_similarity,
)
from fleetvitals.llm.common.tasks import Batches, Columns, map_batches
from fleetvitals.llm.common.tiles import TOLERANCE

# Shorter vectors are padded to this width, because pseudo-random rotations mix poorly in low dimensions.
MIN_WIDTH = 64
# Minimum number of buckets per hash table entry, to keep collisions between unrelated vectors rare.
BUCKETS_PER_ENTRY = 8
_ROTATION_BATCH_CELLS = 1 << 18
_RECALL_SAMPLE_PAIRS = 2000


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    half = len(columns) // 2
    source = columns.copy()
    target = np.empty_like(columns)
    for _ in range(half.bit_length()):
        np.add(source[0::2], source[1::2], out=target[:half])
        np.subtract(source[0::2], source[1::2], out=target[half:])
        source, target = target, source
    return source


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Multi-probe LSH with `tables` hash tables of `rotations` rotations each, for vectors padded to `width`."""

    width: int
    rotations: int
    tables: int
    probes: int

    def _rotated(self, vectors: np.ndarray) -> np.ndarray:
        """Return the rotated vectors with shape (rotations, vectors, tables, width)."""
        shape = (3, self.width, self.rotations, self.tables, 1)
        signs = 1 - 2 * (
            mix64(np.arange(1, math.prod(shape) + 1)) & np.uint64(1)
        ).astype(np.float32)
        rotated = vectors.T.astype(np.float32)[:, None, None, :]
        for sign_flips in signs.reshape(shape):
            rotated = hadamard_transform(np.ascontiguousarray(rotated * sign_flips))
        return np.ascontiguousarray(rotated.transpose(1, 3, 2, 0))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the `probes` most likely bucket keys per vector and table, with shape (vectors, tables, probes)."""
        shape = (len(vectors), self.tables, -1)
        keys = np.tile(
            np.arange(1, self.tables + 1, dtype=np.uint64), len(vectors)
        ).reshape(shape)
        costs = np.zeros(keys.shape, np.float32)
        for coordinates in self._rotated(vectors):
            axes = np.argsort(-np.abs(coordinates))[..., : self.probes]
            values = np.take_along_axis(coordinates, axes, -1)
            vertices = (2 * axes + (values < 0)).view(np.uint64)
            gaps = np.abs(values[..., :1]) - np.abs(values)
            costs = (costs[..., None] + gaps[..., None, :] ** 2).reshape(shape)
            keys = (keys[..., None] * GOLDEN_RATIO + vertices[..., None, :]).reshape(
                shape
            )
            best = np.argsort(costs, kind="stable")[..., : self.probes]
            costs = np.take_along_axis(costs, best, -1)
            keys = np.take_along_axis(keys, best, -1)
        return keys


@cache
def _estimate_table_recall(table: CrossPolytopeHash, threshold: float) -> float:
    """Conservatively estimate the collision probability at cosine similarity `threshold` by sampling random pairs."""
    rng, collisions = np.random.default_rng(0), 0
    for start, end in chunk_by_weight(
        np.full(_RECALL_SAMPLE_PAIRS, table.width), _ROTATION_BATCH_CELLS
    ):
        first, orthogonal = map(
            _normalize_rows, rng.standard_normal((2, end - start, table.width))
        )
        orthogonal = _normalize_rows(
            orthogonal - first * (first * orthogonal).sum(axis=1, keepdims=True)
        )
        second = threshold * first + math.sqrt(1 - threshold**2) * orthogonal
        collisions += (
            (table.buckets(first)[..., None] == table.buckets(second)[..., None, :])
            .any(axis=(1, 2, 3))
            .sum()
        )
    return max(collisions - 2 * math.sqrt(collisions), 1) / _RECALL_SAMPLE_PAIRS


def plan_lsh(
    width: int, vectors: int, threshold: float, recall: float, probes: int
) -> CrossPolytopeHash:
    """Choose enough rotations to keep buckets sparse for the number of `vectors`, and enough tables for `recall`."""
    rotations = math.ceil(math.log(vectors * probes * BUCKETS_PER_ENTRY, 2 * width))
    table = CrossPolytopeHash(width, rotations, 1, probes)
    return replace(
        table,
        tables=math.ceil(
            math.log1p(-recall) / math.log1p(-_estimate_table_recall(table, threshold))
        ),
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _to_scaled_matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Convert vectors to a float64 matrix, scaling each row by a power of two so that squaring cannot overflow."""
    matrix = pad_rows(*from_list_array(vectors), width=width).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


@dataclass(frozen=True)
class _CosineSimilarity:
    """Double-precision cosine similarity with angular distance. A sample's centroid is its mean direction."""

    threshold: float

    def linked(self, contents: pa.Array) -> np.ndarray:
        matrix = _to_scaled_matrix(contents)
        products = matrix @ matrix.T
        return (
            products / np.sqrt(np.outer(products.diagonal(), products.diagonal()))
            >= self.threshold
        )

    def central(self, contents: pa.Array, sample: pa.Array) -> np.ndarray:
        centroid = _normalize_rows(_to_scaled_matrix(sample)).sum(axis=0)
        half_angle = math.acos(self.threshold) / 2
        return _normalize_rows(_to_scaled_matrix(contents)) @ centroid > (
            math.cos(half_angle) + TOLERANCE
        ) * np.linalg.norm(centroid)


def _compute_signatures(
    vectors: DataFrame, plans: dict[int, CrossPolytopeHash]
) -> DataFrame:
    def hash_chunk(chunk: pa.RecordBatch, plan: CrossPolytopeHash) -> Columns:
        matrix = _to_scaled_matrix(chunk["content"], plan.width)
        scopes = chunk["scope"].to_numpy().view(np.uint64)
        buckets = mix64(plan.buckets(matrix)) ^ scopes[:, None, None]
        return {
            "id": chunk["id"],
            "fingerprint": list(map(xxhash.xxh3_128_digest, matrix, scopes.tolist())),
            "bytes": np.full(len(chunk), matrix[0].nbytes),
            "buckets": to_list_array(
                buckets.ravel(), np.full(len(chunk), buckets[0].size)
            ),
        }

    def hash_batches_by_width(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for width, plan in plans.items():
                rows = batch.filter(batch["width"].to_numpy() == width)
                chunk_size = max(
                    16, _ROTATION_BATCH_CELLS // (width * plan.rotations * plan.tables)
                )
                yield from (
                    hash_chunk(rows[start : start + chunk_size], plan)
                    for start in range(0, len(rows), chunk_size)
                )

    return map_batches(vectors, hash_batches_by_width, SIGNATURE_SCHEMA)


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.999,
    probes: int = 4,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster rows with the same `label` whose `embedding` cosine similarity is at least `threshold`.

    Returns one row per vector with `vec_id`, `n_links` (number of direct matches), `component_id`
    (the minimum id in its connected component) and `kept` (whether `vec_id` equals `component_id`).
    Candidate pairs are verified in double precision, so there are no false positives. Regardless of
    input size, a pair exactly at the threshold is found with probability `recall`, and more similar
    pairs with higher probability. Large buckets are split into blocks of `block_rows`, never truncated.

    A vector has no matches if it or its label is null, or if it is empty, all zeros, or contains a
    null or non-finite value. Vectors of different lengths never match. Rows with a null `vec_id` are
    dropped, and duplicate ids are resolved by keeping the vector that sorts first. Empty input
    produces empty output, and other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and 0 < probes <= MIN_WIDTH):
        raise ValueError(
            f"threshold must lie in (0, 1], recall in (0, 1) and probes between 1 and {MIN_WIDTH}"
        )
    input_df = embeddings.select(
        F.col("vec_id").cast("bigint"), "embedding", "label"
    ).toDF("id", "content", "label")
    deduped_df = deduplicate_by_id(input_df, "id", ("content", "label"))
    is_finite = F.forall("content", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("content", lambda value: value != 0)
    ).eqNullSafe(True)
    width = F.pow(
        2, F.length(F.bin(F.greatest(F.size("content"), F.lit(MIN_WIDTH)) - 1))
    ).cast("int")
    vectors_df = deduped_df.filter(is_valid).select(
        "id",
        "content",
        width.alias("width"),
        F.xxhash64("label", F.size("content")).alias("scope"),
    )
    width_counts = vectors_df.groupBy("width").count().collect()
    plans = {
        width: plan_lsh(width, count, threshold, recall, probes)
        for width, count in width_counts
    }
    signatures_df = _compute_signatures(vectors_df, plans).unionByName(
        deduped_df.filter(~is_valid).select("id"), allowMissingColumns=True
    )
    clusters_df = cluster_by_similarity(
        signatures_df,
        deduped_df.select("id", "content"),
        _CosineSimilarity(threshold),
        block_rows,
    )
    result_df = clusters_df.toDF("vec_id", "n_links", "component_id")
    return result_df.withColumn("kept", F.col("vec_id") == F.col("component_id"))
