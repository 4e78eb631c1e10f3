"""Synthetic texts and reference implementations for the corpus operator tests."""

import random
import tracemalloc
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

# Column names that the operators use internally.
COLLIDING_COLUMNS = "id row rank score count size kept lines tile side words length start label group token hex".split()

# Synthetic texts that cover edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n",
    "one",
    "ÉCOLE İstanbul ΟΔΟΣ é ́x ß 漢字。🙂🙂 no break wide\x1fsep\x00nul",
    "it's 1234 <|endoftext|>x <|ENDOFTEXT|> 's\vwe'll\fend",
    "x" * 3000 + "y",
]


def generate_text(seed, num_words, vocab_size=5000):
    """Generate synthetic text with a long-tailed word distribution: a few words are frequent and most are rare."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def apply_random_edits(text, num_edits, seed):
    """Apply `num_edits` random word substitutions, deletions or insertions to `text`."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        new_word = f"edit{rng.randrange(10**6)}"
        words[index : index + 1] = rng.choice(
            [[new_word], [], [words[index], new_word]]
        )
    return " ".join(words)


def make_documents_df(spark, rows, key="doc_id"):
    """Build a multi-partition DataFrame from (id, text) rows, with extra columns that collide with internal names."""
    ids, texts = zip(*rows, strict=True) if rows else ((), ())
    table = pa.table(
        {key: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return add_colliding_columns(spark.createDataFrame(table).repartition(3))


def add_colliding_columns(df):
    return df.withColumns(
        {name: F.lit("extra") for name in COLLIDING_COLUMNS if name not in df.columns}
    )


def collect_records(df):
    return df.toArrow().to_pylist()


def collect_by_id(df, key="doc_id"):
    records = collect_records(df)
    assert len({row[key] for row in records}) == len(records)
    return {row[key]: row for row in records}


def measure_peak_memory(func):
    """Return the peak bytes allocated by Python and NumPy in this process while `func` runs."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def min_text_per_id(rows):
    rows_with_id = sorted(
        (row for row in rows if row[0] is not None),
        key=lambda row: (row[1] is None, row[1]),
        reverse=True,
    )
    return dict(sorted(dict(rows_with_id).items()))


def brute_force_components(ids, is_similar):
    """Compare all pairs and return each ID's degree and the minimum ID in its connected component."""
    degrees = dict.fromkeys(ids, 0)
    components = {node: {node} for node in ids}
    for left, right in combinations(ids, 2):
        if is_similar(left, right):
            degrees[left] += 1
            degrees[right] += 1
            if components[left] is not components[right]:
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return {node: (degrees[node], min(components[node])) for node in ids}


def meets_jaccard_threshold(left, right, threshold):
    """Return whether two sets are non-empty and have a Jaccard similarity of at least `threshold`, an exact fraction."""
    return bool(left and right) and len(left & right) >= threshold * len(left | right)


def make_shingles(text, n=5):
    words = (text or "").lower().encode().split()
    return {
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    }
