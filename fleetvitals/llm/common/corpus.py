"""Corpus table schemas and readers, plus helpers to deduplicate, filter and sample rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetvitals.operators.common.groups import has_oversized_group, top_n_per_group
from fleetvitals.scratch import spilled, spill_with_metrics
from fleetvitals.sources import files

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

_REQUIRED_COLUMNS = ("doc_id", "item_id", "vec_id", "text", "embedding")
_REPARTITION_BYTES = 2 << 20
_MAX_REPARTITION_TASKS = 128
_SIEVE_WORDS = 1 << 21


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, keeping its Parquet types and extra columns and matching schema columns case-insensitively.

    Raises ValueError if its id, text or embedding column is missing. Other missing schema columns are added as nulls.
    """
    df, schema = spark.read.parquet(f"{data_dir}/{name}.parquet"), StructType.fromDDL(
        SCHEMAS[name]
    )
    df = df.toDF(
        *(
            column.lower() if column.lower() in schema.names else column
            for column in df.columns
        )
    )
    missing_fields = [field for field in schema if field.name not in df.columns]
    if missing_required := [
        field.name for field in missing_fields if field.name in _REQUIRED_COLUMNS
    ]:
        raise ValueError(f"the table {name} lacks the columns {missing_required}")
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents. A single small file is repartitioned, since it may be one row group read by one task."""
    documents = read_table(spark, data_dir, "documents")
    path = f"{data_dir}/documents.parquet"
    num_tasks = (
        -(-files.size(spark, path) // _REPARTITION_BYTES)
        if files.is_file(spark, path)
        else 1
    )
    parallelism = spark.sparkContext.defaultParallelism
    return (
        documents.repartition(min(num_tasks, parallelism), "doc_id")
        if 1 < num_tasks <= _MAX_REPARTITION_TASKS
        else documents
    )


def select_id_and_text(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Select only the id and `text`, to avoid name collisions with columns that an operator adds."""
    return rows.select(
        F.col(key).cast("bigint").alias(key), F.col("text").cast("string").alias("text")
    )


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", order: tuple[str, ...] = ("text",)
) -> DataFrame:
    """Drop rows with a null id and keep the first row per id by `order`, nulls last.

    Duplicate ids are rare, so the id column is checked for them before full rows are shuffled.
    """
    non_null = rows.filter(F.col(key).isNotNull())
    if not has_oversized_group(non_null, [key], 1):
        return non_null
    nested = non_null.select(F.struct("*").alias("row"))
    deduplicated = top_n_per_group(
        nested,
        [f"row.{key}"],
        [F.asc_nulls_last(f"row.{name}") for name in order],
        1,
        "rank",
    )
    return spilled(deduplicated.select("row.*"))


def split_by_bloom_filter(
    rows: DataFrame, ids: DataFrame, key: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into those whose `key` may be in the materialized `ids` and the rest.

    This avoids shuffling all texts for a join against few ids. The broadcast Bloom filter has at most
    `_SIEVE_WORDS` words; beyond about ten ids per word, false positives become increasingly common.
    """

    def word_index_and_bitmask(df: DataFrame) -> tuple[Column, Column]:
        key_hash = F.xxhash64(df[key].cast("bigint"))
        bit_positions = (
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (52, 58)
        )
        first_bit, second_bit = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
            for position in bit_positions
        )
        return key_hash.bitwiseAND(_SIEVE_WORDS - 1), first_bit.bitwiseOR(second_bit)

    word_index, bitmask = word_index_and_bitmask(ids)
    bloom = F.broadcast(
        ids.groupBy(word_index.alias("word")).agg(F.bit_or(bitmask).alias("bits"))
    )
    word_index, bitmask = word_index_and_bitmask(rows)
    might_match = (word_index == bloom["word"]) & (
        bloom["bits"].bitwiseAND(bitmask) == bitmask
    )
    return rows.join(bloom, might_match, "left_semi"), rows.join(
        bloom, might_match, "left_anti"
    )


def semi_join_ids(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the rows whose `key` is in the materialized `ids`. Most other rows are dropped before the shuffle."""
    return split_by_bloom_filter(rows, ids, key)[0].join(
        ids.select(key), key, "left_semi"
    )


def anti_join_ids(
    rows: DataFrame, rejected: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Return the rows whose `key` is not in `rejected`, with all columns unchanged. Most rows are not shuffled.

    If the ids are no larger than their Bloom filter, they are broadcast directly. Each downstream
    step then scans `rows` once and builds one broadcast table on the driver.
    """
    ids, metrics = spill_with_metrics(rejected.select(key), ids=F.count("*"))
    if metrics["ids"] <= _SIEVE_WORDS // 2:
        return rows.join(F.broadcast(ids), rows[key] == ids[key], "left_anti")
    candidates, unmatched = split_by_bloom_filter(rows, ids, key)
    return unmatched.unionByName(candidates.join(ids, key, "left_anti"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether `doc_id` hashes to `fold` out of `num_folds`, for a deterministic holdout split."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label: str, limit: int
) -> DataFrame:
    """Return `doc_id`, `text` and a boolean `label` for up to `limit` labelled documents, sampled by id hash.

    Null labels are ignored. A document with conflicting labels is treated as positive.
    """
    valid_labels = labels.filter(F.col(label).isNotNull()).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col(label).cast("boolean")).alias("label")
    )
    sampled = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return deduplicate_by_id(select_id_and_text(documents)).join(
        F.broadcast(sampled), "doc_id"
    )
