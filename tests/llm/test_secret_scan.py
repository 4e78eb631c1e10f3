"""Test secret scanning against a Python regex reference, and the classification of findings by ownership."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from fleetvitals.llm import queries
from fleetvitals.llm.secret_scan import find_secrets, collect_secret_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    collect_records,
    table,
    add_colliding_columns,
)

# All credentials in this file are fake test data.
LEAKED_SECRET = "token = 9fK2mQ7xLw4ZpR8v"
TUTORIAL_SECRET = "api_key: 'Qm3xT8bN5vC1zH6j'"
FORKED_SECRET = "secret=Zr7Yp2Wn9Uk4Sg1Q"
PLACEHOLDER_SECRET = "password=your_password_here1"
OPAQUE_TOKEN = "tok_7Hq2Lm9Xv4Bc8Nd3Rf6Tg1"
FRAGMENTS = [
    *(
        "token",
        "PASSWORD",
        "Api_Key",
        "apikey",
        "secret",
        "paſſwd",
        "toKen",
        "AKIA",
        "AKIAQ2W3E4R5T6Y7U8",
    ),
    *(
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "\t",
        "🙂",
        "é",
        "0123abcd",
        "deadbeef",
        "Z9",
        "a.b-c/d+e",
    ),
]

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def reference_spans(text):
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_base_spans_match_regex_reference_without_python_udfs(
    spark, small_corpus, tmp_path, monkeypatch
):
    rng = random.Random(1)
    texts = [
        *("".join(rng.choices(FRAGMENTS, k=150)) for _ in range(300)),
        *(row["text"] for row in table(small_corpus, "documents")),
        *EDGE_CASE_TEXTS,
        "token=secret: abcdefghijklmnop",
        f"{generate_text(1, 100_000)} {LEAKED_SECRET}",
        "f" * 200_000,
        "0123456789abcdef " * 5000,
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    result_df = queries.secret_report(spark, str(tmp_path))
    result_df.write.parquet(str(tmp_path / "result"))
    assert "regexp_extract_all" in "".join(plans) and not re.search(
        "Python|Pandas|Arrow", "".join(plans)
    )
    report = collect_by_id(result_df)
    for doc_id, text in enumerate(texts):
        expected_spans, row = reference_spans(text), report[doc_id]
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("live")
        ] == expected_spans
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected_spans)
            for kind in PATTERNS
        )
    assert all(
        sum(report[doc_id][f"n_{kind}"] for doc_id in range(300)) > 20
        for kind in PATTERNS
    )


def test_ownership_distinguishes_live_credentials_from_copied_examples(spark):
    rows = [
        *((LEAKED_SECRET, "ann", f"repo{i}") for i in range(50)),
        *((TUTORIAL_SECRET, owner, "demo") for owner in ("ann", "bob", None)),
        *((FORKED_SECRET, "bob" if i else "ann", f"repo{i}") for i in range(21)),
        *(
            (text, "cy", None)
            for text in (PLACEHOLDER_SECRET, f"use {OPAQUE_TOKEN}.", None)
        ),
    ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    rows_with_ids += [rows_with_ids[0], (None, LEAKED_SECRET, "eve", "other")]
    documents_df = add_colliding_columns(
        spark.createDataFrame(
            rows_with_ids, "doc_id long, text string, user string, project string"
        )
    )
    findings_df = find_secrets(documents_df, "user", "project")
    verdicts = {
        (rows[r["doc_id"]][0], r["owners"], r["repositories"], r["verdict"])
        for r in collect_records(findings_df)
    }
    assert verdicts == {
        (LEAKED_SECRET, 1, 50, "live"),
        (TUTORIAL_SECRET, 3, 3, "example"),
        (FORKED_SECRET, 2, 21, "example"),
        (PLACEHOLDER_SECRET, 1, 1, "placeholder"),
        (f"use {OPAQUE_TOKEN}.", 1, 1, "live"),
    }
    report = collect_by_id(collect_secret_spans(documents_df, findings_df))
    spans_by_text = {
        rows[doc_id][0]: [tuple(span.values()) for span in row["spans"]]
        for doc_id, row in report.items()
    }
    assert spans_by_text[LEAKED_SECRET] == [(0, "assign", 24), (8, "live", 24)]
    assert (
        spans_by_text[TUTORIAL_SECRET] == [(0, "assign", 26)]
        and report[50]["examples"] == 1
    )
    assert spans_by_text[f"use {OPAQUE_TOKEN}."] == [(4, "live", 30)]
    assert spans_by_text[None] == [] and len(report) == len(rows)


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert collect_secret_spans(
        empty_df, find_secrets(empty_df, "group", "doc_id")
    ).isEmpty()
