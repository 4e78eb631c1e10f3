"""Test collocation mining against an in-memory reference implementation and its SQL specification."""

import random
import re
from collections import Counter

import pytest

from fleetvitals.llm import collocations, phrase_counts, queries
from fleetvitals.specifications import load_specification
from tests.llm.support import EDGE_CASE_TEXTS, add_colliding_columns
from tests.support import assert_matches_sql, collect_sorted_rows, settings

# Synthetic words that share prefixes or contain characters that sort before and after the space character.
WORDS = [
    "a",
    "a",
    "a",
    "A",
    "ab",
    "a\x01",
    "a\x00b",
    "a-b",
    "b",
    "É",
    "é",
    "￿",
    "🙂",
    "no break",
]


def documents(spark, rows):
    return add_colliding_columns(
        spark.createDataFrame(rows, "lang string, text string").repartition(3)
    )


def generate_rows(seed):
    rng = random.Random(seed)
    separators = [" "] * 20 + ["  ", "\t", ". ", ",", "\r\n", "\v", " ? "]

    def random_text(num_words):
        return "".join(
            rng.choice(WORDS) + rng.choice(separators) for _ in range(num_words)
        )

    rows = [
        (
            rng.choice(["en", "de", None, "und", "", "x\ny z"]),
            random_text(rng.randrange(120)),
        )
        for _ in range(150)
    ]
    rows += [("en", "New York City Hall, new york")] * 6
    return [
        *rows,
        *((None, text) for text in EDGE_CASE_TEXTS * 3),
        ("de", random_text(9000)),
    ]


def reference_ngram_counts(rows, max_words=4):
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall("[^ \t]+", segment))
            counts[lang, ()] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, words[start : start + size])
                    for start in range(len(words) - size + 1)
                )
    return counts


def reference_collocations(rows, min_count):
    counts = reference_ngram_counts(rows)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for end in range(len(words) + 1)
        for start in range(end)
        if end - start < len(words)
        and 100 * count >= 80 * counts[lang, words[start:end]]
    }
    results = []
    for lang, words in candidates.keys() - subsumed:
        phrase_count = counts[lang, words]
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, split, left, right = min(
            (2_000_000 * phrase_count // sum(pair), k, *pair)
            for k, pair in enumerate(split_counts, 1)
        )
        results.append(
            (
                lang,
                " ".join(words),
                phrase_count,
                left,
                right,
                counts[lang, ()],
                score,
                split,
            )
        )
    return sorted(results)


@pytest.mark.parametrize(
    ("range_rows", "filter_words", "batch_rows"), [(10**6, 1 << 20, 10_000), (40, 1, 7)]
)
def test_matches_reference_regardless_of_range_filter_and_batch_size(
    spark, range_rows, filter_words, batch_rows
):
    rows = generate_rows(1)
    limits = {"range_rows": range_rows, "filter_words": filter_words}
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        actual = collocations.mine_collocations(documents(spark, rows), 3, **limits)
    expected = reference_collocations(rows, 3)
    assert len(expected) > 500 and collect_sorted_rows(actual) == expected


def test_counts_overlapping_occurrences_of_long_phrases(spark):
    rows = [("en", "la " * 10), ("en", "x y z. X Y Z")]
    counts = reference_ngram_counts(rows, 6)
    expected = sorted(
        (lang, " ".join(words), len(words), n)
        for (lang, words), n in counts.items()
        if n > 1
    )
    assert (
        collect_sorted_rows(phrase_counts.count_phrases(documents(spark, rows), 2, 6))
        == expected
    )
    assert ("en", "la la la la la la", 6, 5) in expected


def test_phrase_is_subsumed_at_exactly_80_percent_even_by_a_subsumed_phrase(spark):
    rows = [
        *[("en", "p q r s")] * 8,
        *[("en", "q r")] * 2,
        *[("de", "p q r")] * 7,
        *[("de", "q r")] * 2,
    ]
    actual = collocations.mine_collocations(documents(spark, rows), 2)
    assert collect_sorted_rows(actual, "lang", "phrase") == [
        ("de", "p q r"),
        ("de", "q r"),
        ("en", "p q r s"),
    ]


def test_scores_are_exact_for_counts_near_int64_max(spark):
    max_long = 2**63 - 1
    count = max_long // 3
    schema = "lang string, phrase string, words int, count long, extension long, left array<long>, right array<long>"
    rows = [
        (
            "en",
            "x y z",
            3,
            count,
            count * 4 // 5 - 1,
            [max_long, max_long - 1, max_long - 2],
            [max_long, max_long, max_long - 5],
        ),
        (
            "en",
            "x y",
            2,
            count,
            -(-count * 4 // 5),
            [max_long, max_long],
            [max_long, max_long],
        ),
    ]
    # The second split scores lower before rounding, but the two splits tie after rounding.
    expected = (
        "en",
        "x y z",
        count,
        max_long - 1,
        max_long - 5,
        max_long,
        2_000_000 * count // (2 * max_long - 6),
        1,
    )
    assert collect_sorted_rows(
        collocations.score_phrases(spark.createDataFrame(rows, schema))
    ) == [expected]


def test_top_k_per_language_matches_reference_when_split_across_tasks(spark):
    rows = generate_rows(2)
    actual = collocations.top_k_per_language(
        collocations.mine_collocations(documents(spark, rows), 2), 10, task_rows=40
    )
    ranks, expected = Counter(), []
    for lang, *rest in sorted(
        reference_collocations(rows, 2),
        key=lambda row: (-row[6], -row[2], row[1].encode()),
    ):
        ranks[lang] += 1
        expected += [(lang, ranks[lang], *rest)] * (ranks[lang] <= 10)
    assert collect_sorted_rows(actual) == sorted(expected)


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", "too rare")]])
def test_returns_no_rows_without_frequent_phrases(spark, rows):
    assert (
        collocations.top_k_per_language(
            collocations.mine_collocations(documents(spark, rows)), 5
        ).count()
        == 0
    )


def test_query_matches_sql_specification(spark, medium_corpus):
    actual = queries.phrase_collocations(spark, medium_corpus)
    assert (
        assert_matches_sql(
            actual, medium_corpus, load_specification("phrase_collocations")
        )
        > 100
    )
