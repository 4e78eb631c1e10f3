"""Tests that the corpus jobs keep driver memory usage low."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from fleetvitals.llm import deobfuscation
from fleetvitals.llm.common.words import NUM_COUNTERS
from fleetvitals.llm.line_dedup import deduplicate_lines
from fleetvitals.scratch import spilled
from tests.llm.support import (
    collect_by_id,
    apply_random_edits,
    make_documents_df,
    measure_peak_memory,
    generate_text,
)


def test_drop_near_duplicates_runs_bounded_number_of_spark_jobs(spark, tmp_path):
    base_text = generate_text(1, 200, 10**6)
    suffix = generate_text(2, 5, 10**6)
    other_text = generate_text(3, 200, 10**6)
    original_texts = [
        base_text,
        f"{base_text}\n{suffix}",
        other_text,
        apply_random_edits(other_text, 1, 1),
    ]
    pq.write_table(
        pa.table({"doc_id": range(4), "text": original_texts}),
        tmp_path / "documents.parquet",
    )
    documents_df = spilled(
        make_documents_df(
            spark, list(enumerate([base_text, suffix, *original_texts[2:]]))
        )
    )
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "near copies")
    try:
        assert collect_by_id(
            corpus_pipeline.drop_near_duplicates(spark, documents_df, str(tmp_path))
        ).keys() == {0, 2}
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("near copies")) <= 95


def test_character_model_keeps_single_copy_of_counts_in_memory(spark):
    documents_df = make_documents_df(spark, [(1, generate_text(1, 50))])
    assert (
        measure_peak_memory(lambda: deobfuscation.fit_character_model(documents_df))
        < 2 * 4 * deobfuscation.NUM_SYMBOLS**4
    )


def test_line_dedup_keeps_single_copy_of_word_counts_in_memory(spark):
    documents_df = make_documents_df(spark, [(1, generate_text(1, 50))])
    assert (
        measure_peak_memory(lambda: deduplicate_lines(documents_df))
        < 1.5 * 8 * NUM_COUNTERS
    )
