"""Salted joins for skewed keys, such as a database ID or a session that blocks many others.

Adaptive query execution (AQE) splits a skewed join key only when both sides come directly from a shuffle
and the next step does not reuse it. A lookup that was itself grouped by the key prevents that, so these
joins salt the key explicitly. Neither forces a broadcast; Spark decides based on size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.numbers import percent

LOOKUP_REPLICAS = 16
FETCH_SALT_BUCKETS = 1024
_SALT_COLUMN = "_salt"

# Spark decides whether to inject a Bloom filter from a table's size on disk, but its shuffle size is many times larger.
_BLOOM_SCAN_THRESHOLD_KEY = (
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"
)
BLOOM_FILTER_CONF = {
    _BLOOM_SCAN_THRESHOLD_KEY: "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "4g",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(1 << 26),
    # Filter only on the first key of a query's first join; filters on the other keys would just add scans.
    "spark.sql.optimizer.runtimeFilter.number.threshold": "1",
}


def _with_salt(
    rows: DataFrame, spread_by: Sequence[Column | str], num_buckets: int
) -> DataFrame:
    """Add a deterministic salt by hashing `spread_by`, so that a retried task computes the same value."""
    return rows.withColumn(_SALT_COLUMN, F.pmod(F.hash(*spread_by), F.lit(num_buckets)))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Inner, left, semi or anti join to a much smaller `lookup`, which is replicated to every salt bucket.

    Each side gets its own shuffle, so AQE can split a skewed key further.
    """
    # Unlike explode, unpivot multiplies Spark's size estimate, so the broadcast check accounts for every replica.
    salts = [
        F.lit(salt).alias(f"{_SALT_COLUMN}{salt}") for salt in range(LOOKUP_REPLICAS)
    ]
    replicated = lookup.unpivot(lookup.columns, salts, "_copy", _SALT_COLUMN).drop(
        "_copy"
    )
    return (
        _with_salt(rows, spread_by, LOOKUP_REPLICAS)
        .join(replicated, [*keys, _SALT_COLUMN], how)
        .drop(_SALT_COLUMN)
    )


def fetch_join(
    rows: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Inner, left or anti join to the distinct rows of a `source` that is too large to replicate.

    Each source row is sent only to the salt buckets that contain its key. Deduplication happens
    afterwards, when few rows remain.
    """
    salted = _with_salt(rows, spread_by, FETCH_SALT_BUCKETS)
    matches = salted.select(*keys, _SALT_COLUMN).distinct().join(source, list(keys))
    # Deduplicating on a single struct forces a separate shuffle, so Spark can still split heavily duplicated keys.
    deduplicated = matches.select(F.struct("*").alias("row")).distinct().select("row.*")
    return salted.join(deduplicated, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def prefiltered_join(
    rows: DataFrame,
    small_df: DataFrame,
    keys: Sequence[str],
    filter_df: DataFrame,
    filter_keys: Sequence[str],
) -> DataFrame:
    """Inner join to the distinct rows of `small_df`, for cases where `filter_keys` alone exclude most `rows`.

    In a session with `BLOOM_FILTER_CONF`, a Bloom filter drops those rows before the shuffle. Spark builds one
    only for a single join key, hence the hash, and only from a filtered scan. `filter_df` is that scan and must
    contain every key in `small_df`. The inner join reuses the shuffle of the semi join.
    """
    if (
        rows.sparkSession.conf.get(_BLOOM_SCAN_THRESHOLD_KEY)
        != BLOOM_FILTER_CONF[_BLOOM_SCAN_THRESHOLD_KEY]
    ):
        return small_df.distinct().join(rows, list(keys))
    key_aliases = {key: f"_{key}" for key in keys}
    same_hash = F.xxhash64(*filter_keys) == F.xxhash64(
        *(key_aliases[key] for key in filter_keys)
    )
    join_conditions = [
        same_hash,
        *(F.col(key) == F.col(key_aliases[key]) for key in keys),
    ]
    prefiltered = rows.join(
        filter_df.withColumnsRenamed(key_aliases), join_conditions, "left_semi"
    )
    joined = prefiltered.join(
        small_df.distinct().withColumnsRenamed(key_aliases), join_conditions
    )
    return joined.select(*dict.fromkeys([*keys, *small_df.columns, *rows.columns]))


def with_percent_of_total(
    rows: DataFrame,
    keys: Sequence[str],
    measure: str,
    output_col: str,
    spread_by: Sequence[Column | str],
) -> DataFrame:
    """Add `output_col` with each row's percentage of its key's total `measure`, or null if the total is 0."""
    totals = rows.groupBy(*keys).agg(F.sum(measure).alias("_total"))
    joined = lookup_join(rows, totals, keys, spread_by)
    return joined.select(
        *rows.columns, percent(F.col(measure), F.col("_total")).alias(output_col)
    )
