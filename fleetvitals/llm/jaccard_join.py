"""Jaccard similarity self-join on word n-grams, using MinHash LSH banding to generate candidate pairs."""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.llm.common.arrays import (
    GOLDEN_RATIO,
    to_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from fleetvitals.llm.common.corpus import deduplicate_by_id, select_id_and_text
from fleetvitals.llm.common.linking import (
    BLOCK_ROWS,
    SIGNATURE_SCHEMA,
    cluster_by_similarity,
)
from fleetvitals.llm.common.tasks import Columns, map_texts
from fleetvitals.llm.common.tiles import jaccard_threshold_mask
from fleetvitals.llm.common.words import lower_words


def choose_banding(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return (bands, rows) such that a pair at `threshold` collides in some band with probability at least `recall`.

    More rows per band yield fewer false-positive candidates, so this uses as many as `max_hashes` allows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        collision_prob = threshold**rows
        if 1 - (1 - collision_prob) ** (max_hashes // rows) >= recall:
            return (
                1
                if collision_prob == 1
                else math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
            ), rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
    )


def compute_band_hashes(
    shingles: np.ndarray, counts: np.ndarray, bands: int, rows: int
) -> np.ndarray:
    """Compute one hash per MinHash band for each text with at least one shingle."""
    values = (shingles >> np.uint64(32)).astype(np.uint32) | 1
    starts = lengths_to_offsets(counts)[:-1][counts > 0]
    # Multiplying by an odd number permutes the odd 32-bit integers.
    multipliers = (
        mix64(np.arange(1, bands * rows + 1)).astype(np.uint32).reshape(bands, rows) | 1
    )
    hashes = np.empty((len(starts), bands), np.uint64)
    permuted = np.empty_like(values)
    for band in range(bands):
        band_hash = np.full(len(starts), band + 1, np.uint64)
        for multiplier in multipliers[band]:
            minhashes = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
            band_hash = band_hash * GOLDEN_RATIO + minhashes
        hashes[:, band] = band_hash
    return hashes


@dataclass(frozen=True)
class _ShingleJaccard:
    """Jaccard similarity on full n-gram sets. A sample's centroid is the n-grams found in over half of its texts."""

    ngram: int
    threshold: float

    def linked(self, contents: pa.Array) -> np.ndarray:
        return jaccard_threshold_mask(
            *lower_words(contents).ngrams(self.ngram), self.threshold
        )

    def _sets(self, contents: pa.Array) -> pd.DataFrame:
        shingles, counts = lower_words(contents).ngrams(self.ngram)
        return pd.DataFrame(
            {"text": lengths_to_row_indices(counts), "shingle": shingles}
        ).drop_duplicates()

    def central(self, contents: pa.Array, sample: pa.Array) -> np.ndarray:
        doc_freqs = self._sets(sample)["shingle"].value_counts()
        shingle_sets = self._sets(contents)
        centroid = doc_freqs.index[2 * doc_freqs > len(sample)]
        overlap = np.bincount(
            shingle_sets["text"], shingle_sets["shingle"].isin(centroid)
        )
        return 2 * overlap >= (1 + self.threshold) * (
            np.bincount(shingle_sets["text"]) + len(centroid) - overlap
        )


def cluster_by_jaccard(
    documents: DataFrame,
    ngram: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    max_hashes: int = 192,
    block_rows: int = BLOCK_ROWS,
    unique_ids: bool = False,
) -> DataFrame:
    """Cluster documents whose word n-gram sets have a Jaccard similarity of at least `threshold`.

    Returns one row per document with `doc_id`, `n_links` (number of direct matches), `class_id` (the
    minimum id in its connected component) and `kept` (whether `doc_id` equals `class_id`). Candidate
    pairs are verified on their full sets, so there are no false positives. A pair exactly at the
    threshold is found with probability `recall`, and more similar pairs with higher probability.
    Large buckets are split into blocks of `block_rows`, never truncated.

    Texts are lowercased and split on whitespace, and are never truncated. A text with fewer than
    `ngram` words has a single n-gram; a text that is null or has no words has no matches. Rows with a
    null `doc_id` are dropped, and duplicate ids are resolved by keeping the text that sorts first.
    Set `unique_ids` to skip that pass when ids are known to be unique and non-null. Empty input
    produces empty output, and other columns are ignored.
    """
    bands, rows = choose_banding(threshold, recall, max_hashes)

    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        words = lower_words(batch["text"])
        shingles, counts = words.ngrams(ngram)
        hashes_by_text = np.split(words.hashes, words.offsets[1:-1])
        return {
            "id": batch["doc_id"],
            "fingerprint": [
                xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                for hashes in hashes_by_text
            ],
            "bytes": pc.binary_length(batch["text"]),
            "buckets": to_list_array(
                compute_band_hashes(shingles, counts, bands, rows).ravel(),
                bands * (counts > 0),
            ),
        }

    texts_df = (
        select_id_and_text(documents)
        if unique_ids
        else deduplicate_by_id(select_id_and_text(documents))
    )
    similarity = _ShingleJaccard(ngram, threshold)
    clusters_df = cluster_by_similarity(
        map_texts(texts_df, compute_signatures, SIGNATURE_SCHEMA),
        texts_df.toDF("id", "content"),
        similarity,
        block_rows,
    )
    return clusters_df.toDF("doc_id", "n_links", "class_id").withColumn(
        "kept", F.col("doc_id") == F.col("class_id")
    )
