"""Tests for near-duplicate embedding detection against a brute-force all-pairs comparison."""

import math

import numpy as np

from fleetvitals.llm.embedding_dedup import (
    cluster_embeddings,
    hadamard_transform,
    plan_lsh,
)
from tests.llm.support import (
    collect_by_id,
    brute_force_components,
    add_colliding_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vectors_at_cosine(vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to the input vectors."""
    vectors = vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= vectors * (vectors * orthogonal).sum(axis=-1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=-1, keepdims=True
    )


def outcome(spark, rows, **kwargs):
    rows_by_id = collect_by_id(
        cluster_embeddings(
            add_colliding_columns(spark.createDataFrame(rows, SCHEMA)), **kwargs
        ),
        "vec_id",
    )
    assert all(
        row["kept"] == (row["component_id"] == vec_id)
        for vec_id, row in rows_by_id.items()
    )
    return {
        vec_id: (row["n_links"], row["component_id"])
        for vec_id, row in rows_by_id.items()
    }


def test_links_and_components_match_brute_force_with_groups_split_into_blocks(spark):
    rng = np.random.default_rng(1)
    centroid, low_dim, high_dim = (rng.standard_normal(dim) for dim in (64, 3, 100))
    chain = [rng.standard_normal(64)]
    for _ in range(20):
        chain.append(make_vectors_at_cosine(chain[-1], 0.95, rng))
    vectors = [
        *((vector, 1) for vector in reversed(chain)),
        *(
            (
                make_vectors_at_cosine(centroid, rng.uniform(0.95, 0.99), rng),
                1 + (i % 9 == 0),
            )
            for i in range(70)
        ),
        *[(centroid, 1), (centroid * 3, 1)] * 4,
        *((vector, 1) for vector in rng.standard_normal((40, 64))),
        *(
            (make_vectors_at_cosine(vector, 0.99, rng), 1)
            for vector in (low_dim, low_dim, high_dim, high_dim, np.append(low_dim, 0))
        ),
    ]

    def is_similar(id_a, id_b):
        (a, label_a), (b, label_b) = vectors[id_a], vectors[id_b]
        return (label_a, len(a)) == (label_b, len(b)) and a @ b / np.linalg.norm(
            a
        ) / np.linalg.norm(b) >= 0.93

    rows = [
        (vec_id, vector.tolist(), label)
        for vec_id, (vector, label) in enumerate(vectors)
    ]
    assert outcome(spark, rows, block_rows=8) == brute_force_components(
        range(len(rows)), is_similar
    )


def test_invalid_vectors_have_no_links_and_extreme_values_do_not_overflow(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    singletons = [*((vector, 1) for vector in invalid_vectors), ([1.0, 2.0], None)] * 2
    rows = [(vec_id, *fields) for vec_id, fields in enumerate(singletons)]
    rows += [
        (20, [1e300, 2e300], 1),
        (21, [1e-300, 2e-300], 1),
        (21, [9.0, -1.0], 1),
        (None, [1.0, 2.0], 1),
        rows[0],
    ]
    assert outcome(spark, rows) == {
        vec_id: (0, vec_id) for vec_id in range(len(singletons))
    } | {20: (1, 20), 21: (1, 20)}


def test_empty_input_returns_no_rows(spark):
    assert outcome(spark, []) == {}


def test_hadamard_transform_matches_hadamard_matrix():
    expected = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)).tolist() == expected


def test_lsh_plan_maintains_recall_at_threshold_with_sparse_buckets():
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((300, 64))
    neighbours = make_vectors_at_cosine(vectors, 0.93, rng)
    for num_vectors in (1_000, 100_000_000):
        plan = plan_lsh(64, num_vectors, 0.93, 0.99, 4)
        vector_buckets, neighbour_buckets = (
            [set(row.ravel().tolist()) for row in plan.buckets(side)]
            for side in (vectors, neighbours)
        )
        assert (
            np.mean(
                [
                    bool(a & b)
                    for a, b in zip(vector_buckets, neighbour_buckets, strict=True)
                ]
            )
            >= 0.98
        )
        assert not any(
            a & b
            for a, b in zip(vector_buckets, reversed(neighbour_buckets), strict=True)
        )
