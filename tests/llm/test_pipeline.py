"""Test each corpus pipeline stage on the sample corpus with injected synthetic and edge-case rows."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fleetvitals.llm.common.corpus import read_table
from fleetvitals.scratch import write_and_read_back
from tests.llm.support import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_documents_df,
    generate_text,
    collect_records,
    table,
)

TOXIC, ORIGINAL, COPY, QUOTING, REWRAPPED, LEAKING, CLEAN = range(10_001, 10_008)
MULTILINE_TEXT = "\n".join(generate_text(seed, 60, 10**6) for seed in range(5))
UNIQUE_LINE = generate_text(9, 40, 10**6)


def make_synthetic_texts(benchmark_text):
    """Return synthetic texts keyed by document ID. The first contains deliberately obfuscated insults."""
    return {
        TOXIC: "the 1d10t and the m o r o n of the stuuupid clown",
        ORIGINAL: MULTILINE_TEXT,
        COPY: MULTILINE_TEXT,
        QUOTING: f"{UNIQUE_LINE}\n{apply_random_edits(MULTILINE_TEXT.splitlines()[1], 1, 1)}",
        REWRAPPED: MULTILINE_TEXT.replace("\n", " "),
        LEAKING: f"{generate_text(10, 80, 10**6)} {apply_random_edits(' '.join(benchmark_text.split()), 3, 1)}",
        CLEAN: generate_text(11, 50_000, 10**6),
    }


@pytest.fixture(scope="module")
def corpus(medium_corpus, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = make_synthetic_texts(table(medium_corpus, "benchmark")[0]["text"]) | dict(
        enumerate(EDGE_CASE_TEXTS, 20_000)
    )
    synthetic_rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in texts.items()
    ]
    for name, extra_rows in (
        ("documents", synthetic_rows),
        ("labels", []),
        ("benchmark", []),
    ):
        pq.write_table(
            pa.Table.from_pylist(table(medium_corpus, name) + extra_rows),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def test_resume_fails_when_input_documents_change(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, folder: docs)]
    )
    pq.write_table(
        pa.table({"doc_id": [1], "text": ["one"]}), tmp_path / "documents.parquet"
    )
    corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    pq.write_table(
        pa.table({"doc_id": [1, 2], "text": ["one", "two"]}),
        tmp_path / "documents.parquet",
    )
    with pytest.raises(ValueError, match="older data"):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))


def test_stages_drop_expected_documents_and_pack_the_rest(
    spark, corpus, tmp_path, token_ids, monkeypatch
):
    segments = collect_records(corpus_pipeline.run(spark, corpus, str(tmp_path)))
    documents_df = read_table(spark, corpus, "documents")
    retained_docs, dropped_ids = {
        row["doc_id"]: row for row in collect_records(documents_df)
    }, []
    for stage_number, (name, _) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        stage_df = spark.read.parquet(f"{tmp_path}/{stage_number}-{name}")
        assert stage_df.dtypes == documents_df.dtypes
        previous_docs, retained_docs = retained_docs, {
            row["doc_id"]: row for row in collect_records(stage_df)
        }
        dropped_ids.append(
            {
                doc_id
                for doc_id in previous_docs.keys() - retained_docs.keys()
                if doc_id >= TOXIC
            }
        )
    assert dropped_ids == [{TOXIC}, {COPY}, {REWRAPPED}, {LEAKING}]
    assert (retained_docs[QUOTING]["text"], retained_docs[QUOTING]["n_chars"]) == (
        UNIQUE_LINE,
        len(UNIQUE_LINE),
    )
    assert len(retained_docs) > 0.75 * documents_df.count()
    expected_token_counts = {
        doc_id: len(token_ids(row["text"])) + 1 for doc_id, row in retained_docs.items()
    }
    assert {
        segment["doc_id"]: segment["doc_tokens"] for segment in segments
    } == expected_token_counts
    assert sum(segment["length"] for segment in segments) == sum(
        expected_token_counts.values()
    )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, corpus, str(tmp_path)).count() == len(segments)


def test_drops_near_duplicates_and_contaminated_documents_after_line_deduplication(
    spark, tmp_path
):
    lines = [generate_text(seed, 10, 10**6) for seed in range(60)]
    benchmark_lines = [generate_text(seed, 10, 10**6) for seed in range(100, 104)]
    near_duplicate = [
        apply_random_edits(line, 3, i) if i % 20 == 0 else line
        for i, line in enumerate(lines)
    ]
    # Three clean documents each quote one benchmark line, so line deduplication leaves only the fourth in the contaminated one.
    quoting_docs = [
        [line, generate_text(200 + i, 50, 10**6)]
        for i, line in enumerate(benchmark_lines[:3])
    ]
    texts = [
        "\n".join(doc_lines)
        for doc_lines in (
            lines,
            near_duplicate,
            *quoting_docs,
            [*benchmark_lines, UNIQUE_LINE],
            [lines[0], generate_text(7, 90)],
        )
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [" ".join(benchmark_lines)]}),
        tmp_path / "benchmark.parquet",
    )
    documents_df, retained_ids = read_table(spark, str(tmp_path), "documents"), []
    for name, stage in corpus_pipeline.STAGES[1:4]:
        documents_df = write_and_read_back(
            stage(spark, documents_df, str(tmp_path)), str(tmp_path / name)
        )
        retained_ids.append(
            sorted(row["doc_id"] for row in collect_records(documents_df))
        )
    assert retained_ids == [[0, 1, 2, 3, 4, 5, 6], [0, 2, 3, 4, 5, 6], [0, 2, 3, 4, 6]]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, small_corpus, name, stage
):
    edge_case_df = make_documents_df(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3]), (None, "without an id")],
    )
    result_df = stage(spark, edge_case_df, small_corpus)
    rows = collect_records(result_df)
    keeps_every_row = name in ("toxicity", "packing")
    assert {row["doc_id"] for row in rows} == {
        *range(len(EDGE_CASE_TEXTS)),
        *[None] * keeps_every_row,
    }
    assert sum(row["doc_id"] == 3 for row in rows) == 1 + keeps_every_row
    if name != "packing":
        assert result_df.columns == edge_case_df.columns and {
            row[column] for row in rows for column in COLLIDING_COLUMNS
        } == {"extra"}
    assert stage(spark, make_documents_df(spark, []), small_corpus).isEmpty()
