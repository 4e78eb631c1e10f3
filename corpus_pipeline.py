"""Five-stage pipeline from raw documents to packed training sequences.

Each stage takes the session, the previous stage's output and the data directory, from which it may
read labels or benchmark items. All stages but the last preserve the input columns, whatever their
names. Every stage processes texts without truncation and returns no rows for empty input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.llm import decontamination, jaccard_join, line_dedup, packing, toxicity
from fleetvitals.llm.common.corpus import (
    deduplicate_by_id,
    read_documents,
    read_table,
    split_by_bloom_filter,
    select_id_and_text,
    anti_join_ids,
)
from fleetvitals.llm.common.tasks import workspace
from fleetvitals.llm.common.tokenizing import tokenizer_path
from fleetvitals.llm.queries import SEQUENCE_END_ID, VOCABULARY
from fleetvitals.scratch import new_scratch_path, spilled
from fleetvitals.sources import files

# Packing runs last, after earlier shuffles have grown the executor heaps, so Python has less memory available.
_WORD_CACHE_SHARE = 1 / 8


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in `sf_dir`.

    Null and empty texts are kept, as are rows with a null id. Rows that share an id are dropped together.
    """
    model = toxicity.fit_toxicity(
        read_documents(spark, sf_dir), read_table(spark, sf_dir, "labels")
    )
    return anti_join_ids(
        docs, toxicity.score_toxicity(docs, model).filter("predicted = 1")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that become blank as a result.

    `n_chars` is recomputed from the new text. Texts that were already null or empty are kept. The
    output is deduplicated by id, keeping the minimum text, and rows with a null id are dropped.
    """
    nested_df = docs.select("doc_id", "text", F.struct("*").alias("rest"))
    deduped_df = line_dedup.deduplicate_lines(
        nested_df.withColumn("rest", F.col("rest").dropFields("text"))
    )
    retained_df = deduped_df.filter(
        (F.col("n_removed") == 0) | F.col("text").rlike(r"\S")
    )
    updated_columns = {
        "text": F.col("text"),
        "n_chars": F.length("text").cast("bigint"),
    }
    return retained_df.select(
        *(
            updated_columns.get(name, F.col("rest")[name]).alias(name)
            for name in docs.columns
        )
    )


def _get_shortened_versions(
    spark: SparkSession, texts: DataFrame, sf_dir: str, version: Column
) -> DataFrame:
    """Find the texts that are a source document in `sf_dir` with some lines removed.

    The returned `text` column is `version`, an expression over the `text` and `original` columns.
    """
    originals_df = deduplicate_by_id(
        select_id_and_text(read_documents(spark, sf_dir))
    ).toDF("doc_id", "original")
    current_hashes, original_hashes = (
        df.select("doc_id", F.xxhash64(df.columns[1]).alias("hash"))
        for df in (texts, originals_df)
    )
    added_lines = F.array_except(F.split("text", "\n"), F.split("original", "\n"))
    with workspace(spark) as materialize:
        changed_df = materialize(
            current_hashes.join(original_hashes, ["doc_id", "hash"], "left_anti")
        )
        joined_df = (
            split_by_bloom_filter(texts, changed_df)[0]
            .join(split_by_bloom_filter(originals_df, changed_df)[0], "doc_id")
            .filter("text != original")
        )
        shortened_df = joined_df.filter(
            (F.size(added_lines) == 0) & F.col("text").rlike(r"\S")
        )
        return spilled(shortened_df.select("doc_id", version.alias("text")))


def _remove_near_duplicates(docs: DataFrame, texts: DataFrame) -> DataFrame:
    return anti_join_ids(
        docs,
        jaccard_join.cluster_by_jaccard(texts, unique_ids=True).filter(~F.col("kept")),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Texts without words are all kept.

    Line deduplication reduces a near-duplicate to its edited lines, which no longer match anything.
    So a first pass uses the original text of documents that lost lines, and a second pass uses the
    current text of all documents. Rows are deduplicated by id, and rows with a null id are dropped.
    """
    docs = deduplicate_by_id(docs)
    shortened_df = _get_shortened_versions(
        spark, select_id_and_text(docs), sf_dir, F.col("original")
    )
    if not shortened_df.isEmpty():
        docs = _remove_near_duplicates(
            docs,
            anti_join_ids(select_id_and_text(docs), shortened_df).union(shortened_df),
        )
    return _remove_near_duplicates(docs, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match a benchmark item in `sf_dir`, either before or after line deduplication.

    Null and empty texts are kept. Rows are deduplicated by id, and rows with a null id are dropped.
    """
    docs = deduplicate_by_id(docs)
    shortened_df = _get_shortened_versions(
        spark, select_id_and_text(docs), sf_dir, F.concat_ws("\n", "original", "text")
    )
    search_df = anti_join_ids(select_id_and_text(docs), shortened_df).union(
        shortened_df
    )
    return anti_join_ids(
        docs,
        decontamination.find_leaks(search_df, read_table(spark, sf_dir, "benchmark")),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk each text, returning one row per piece with its `ids` and position in a training sequence.

    A null or empty text yields only the end-of-sequence id. `packing.assemble_sequences` concatenates the pieces.
    """
    pieces_df = packing.tokenize_and_chunk(
        docs, tokenizer_path(VOCABULARY), SEQUENCE_END_ID, cache_share=_WORD_CACHE_SHARE
    )
    return packing.pack_pieces(pieces_df).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output as Parquet for the next stage to read.

    A stage's directory is published only once it is complete. Pass the same `output_dir` again to
    resume a run; resuming is rejected if the input files have changed.
    """
    if output_dir:
        input_fingerprints = [
            files.fingerprint(spark, f"{sf_dir}/{name}.parquet")
            for name in ("documents", "labels", "benchmark")
        ]
        files.claim_folder(spark, output_dir, input_fingerprints)
    run_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        stage_dir = f"{stage_number}-{name}"
        if not files.exists(spark, f"{run_dir}/{stage_dir}"):
            with files.published_folder(spark, run_dir, stage_dir) as staging_path:
                stage(spark, docs, sf_dir).write.parquet(staging_path)
        docs = spark.read.parquet(f"{run_dir}/{stage_dir}")
    return docs
