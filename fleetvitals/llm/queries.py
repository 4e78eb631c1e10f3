"""Predefined corpus jobs. Each applies one operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.llm import (
    best_fit,
    collocations,
    decontamination,
    embedding_dedup,
    jaccard_join,
    language_model,
    line_dedup,
    packing,
    quality,
    secret_scan,
    token_alignment,
    token_files,
    toxicity,
)
from fleetvitals.llm.common.corpus import in_fold, read_documents, read_table
from fleetvitals.llm.common.tokenizing import ID_TYPE, tokenizer_path
from fleetvitals.scratch import new_scratch_path

VOCABULARY = "word_bpe_49k.json"
ALIGNED_VOCABULARIES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
# End-of-document token ids for token files and packed sequences.
FILE_END_ID = 2
SEQUENCE_END_ID = 1


def _add_held_out_flag(scores: DataFrame, is_held_out: Column) -> DataFrame:
    return scores.select(
        "doc_id", is_held_out.eqNullSafe(True).alias("held_out"), *scores.columns[1:]
    )


def embedding_near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Return each embedding's near-duplicate count within its label, and its cluster representative."""
    return embedding_dedup.cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, including obfuscated words. One fifth of the labels is held out."""
    documents = read_documents(spark, data_dir)
    is_held_out = in_fold(5, 0)
    model = toxicity.fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return _add_held_out_flag(toxicity.score_toxicity(documents, model), is_held_out)


def token_file_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to random-access token files, and read back each document's offset and checksum."""
    output_path = output_dir or new_scratch_path(spark, "token-files")
    documents = read_documents(spark, data_dir)
    token_files.write_token_files(
        documents, output_path, tokenizer_path(VOCABULARY, tokenizer_dir), FILE_END_ID
    )
    n_tokens = (F.length("ids") / ID_TYPE.itemsize).cast("bigint")
    exported = token_files.read_token_files(spark, output_path)
    return exported.select(
        "doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains an exact or fuzzy match of a benchmark item, and its closest match."""
    documents = read_documents(spark, data_dir)
    leaks = decontamination.find_leaks(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.contamination_by_document(documents, leaks)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on the corpus. One tenth of the documents is held out."""
    documents = read_documents(spark, data_dir)
    is_held_out = in_fold(10, 0)
    model = language_model.fit_language_model(documents.filter(~is_held_out))
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    scores = language_model.score_documents(documents, model)
    report = scores.select(
        "doc_id",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )
    return _add_held_out_flag(report, is_held_out)


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    documents = read_documents(spark, data_dir)
    chunks = packing.tokenize_and_chunk(
        documents, tokenizer_path(VOCABULARY, tokenizer_dir), SEQUENCE_END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def deduplicated_lines(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Remove the lines of each document that are exact or near duplicates of an earlier line in the corpus."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return line_dedup.deduplicate_lines(documents, threshold)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on labelled pairs. One third of the labels is held out."""
    documents = read_documents(spark, data_dir)
    is_held_out = in_fold(3, 1)
    model = quality.fit_from_labels(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return _add_held_out_flag(quality.score_quality(documents, model), is_held_out)


def secret_report(
    spark: SparkSession,
    data_dir: str,
    owner: str = "source",
    repository: str = "doc_id",
) -> DataFrame:
    """Report the credentials in each document and which appear live. `owner` and `repository` are column names."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    documents = read_documents(spark, data_dir)
    findings = secret_scan.find_secrets(documents, owner, repository)
    return secret_scan.collect_secret_spans(documents, findings).select(
        "doc_id",
        *(count_spans(rule.kind) for rule in secret_scan.BASE_RULES),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span.kind != secret_scan.LIVE)),
            256,
        ).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        count_spans(secret_scan.LIVE),
        F.col("examples").cast("bigint").alias("n_examples"),
    )


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return each document's near-duplicate count, based on five-word shingles, and its cluster representative."""
    return jaccard_join.cluster_by_jaccard(
        read_documents(spark, data_dir), threshold=threshold
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two vocabularies, and score the links by their corpus frequency."""
    tokenizer_files = (
        tokenizer_path(name, tokenizer_dir) for name in ALIGNED_VOCABULARIES
    )
    alignments = token_alignment.align_tokens(
        read_documents(spark, data_dir), *tokenizer_files
    )
    link_scores = token_alignment.score_links(
        alignments, token_alignment.count_links(alignments)
    )
    counts = alignments.select("doc_id", "n_a", "n_b", "n_groups")
    return counts.join(link_scores, "doc_id").join(
        token_alignment.compute_group_digests(alignments), "doc_id"
    )


def best_fit_packing(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    capacity: int = best_fit.CAPACITY,
) -> DataFrame:
    """Pack documents into as few sequences as possible and return their positions, splitting only those over `capacity`."""
    documents = read_documents(spark, data_dir)
    chunks = packing.tokenize_and_chunk(
        documents, tokenizer_path(VOCABULARY, tokenizer_dir), SEQUENCE_END_ID, capacity
    )
    chunk_index = F.floor(F.col("start") / capacity).cast("int").alias("piece")
    checksum = F.crc32("ids").alias("ids_crc32")
    return best_fit.pack_best_fit(
        chunks.select("doc_id", chunk_index, "start", "length", checksum), capacity
    ).pieces


def phrase_collocations(
    spark: SparkSession, data_dir: str, limit: int = 2000
) -> DataFrame:
    """Return the top `limit` collocations of two to four words for each language."""
    return collocations.top_k_per_language(
        collocations.mine_collocations(read_documents(spark, data_dir)), limit
    )
