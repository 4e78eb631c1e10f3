"""Tests for benchmark decontamination against brute-force alignment of every item with every full document."""

import random
import re

import numpy as np
import pytest

from fleetvitals.llm import decontamination, queries
from fleetvitals.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    SeedConfig,
    contamination_by_document,
    find_leaks,
    smith_waterman,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    make_documents_df,
    generate_text,
    collect_records,
    table,
)


def alignment_score(item, text):
    best_score, prev_row = 0, [0] * (len(text) + 1)
    for item_word in item:
        row = [0]
        for position, text_word in enumerate(text):
            substitution_score = MATCH if item_word == text_word else MISMATCH
            row.append(
                max(
                    0,
                    prev_row[position] + substitution_score,
                    prev_row[position + 1] + GAP,
                    row[-1] + GAP,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def test_batched_smith_waterman_matches_reference():
    rng = np.random.default_rng(1)
    items = rng.integers(4, size=(100, 9))
    windows = rng.integers(4, size=(100, 17))
    for item, window, score, begin, end in zip(
        items, windows, *smith_waterman(items, windows), strict=True
    ):
        assert (
            score
            == alignment_score(item, window)
            == alignment_score(item, window[begin:end])
        )


def test_scores_of_exact_edited_and_partial_copies_match_full_alignment(spark):
    items = [
        generate_text(seed, length, 10**6)
        for seed, length in enumerate((20, 40, 40, 100, 5))
    ]
    template = "which of the following is true"
    items += [f"{template} {generate_text(seed, 25, 10**6)}" for seed in range(10, 16)]
    snippets = [
        *items[:6],
        *(
            apply_random_edits(items[1], num_edits, num_edits)
            for num_edits in range(1, 12)
        ),
        items[2].upper().replace(" ", "!!\n"),
        " ".join(items[3].split()[40:65]),
        f"{items[0]} {generate_text(50, 400)} {apply_random_edits(items[0], 2, 1)} {items[2]}",
        " ".join(random.Random(1).sample(items[1].split(), 40)),
        " ".join(items[1].split()[:6]),
        template,
    ]
    texts = [
        f"{generate_text(100 + n, 10 * (n % 3))} {text} {generate_text(200 + n, 30 * (n % 2))}"
        for n, text in enumerate(snippets)
    ]
    expected = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(map(words, items)):
            score = alignment_score(item, words(text))
            if score >= MATCH * min(max(0.4 * len(item), 8), 20, len(item)):
                expected[doc_id, item_id] = score
    assert {doc_id for doc_id, _ in expected} == set(range(len(texts) - 3))

    long_text = f"{generate_text(1, 150_000)} {items[0]}"
    documents_df = make_documents_df(
        spark,
        [
            *enumerate([*texts, *EDGE_CASE_TEXTS[:4]]),
            (0, texts[0]),
            (None, texts[1]),
            (99, long_text),
        ],
    )
    benchmark_df = make_documents_df(
        spark,
        [*enumerate([*items, *EDGE_CASE_TEXTS[:4]]), (0, items[0]), (None, items[1])],
        "item_id",
    )
    leaks_df = find_leaks(
        documents_df, benchmark_df, seeding=SeedConfig(max_items=3, filter_words=64)
    )
    assert {
        (row["doc_id"], row["item_id"]): row["score"]
        for row in collect_records(leaks_df)
    } == expected | {(99, 0): 40}
    results = collect_by_id(contamination_by_document(documents_df, leaks_df))
    assert {n for n, row in results.items() if row["contaminated"]} == {
        99,
        *range(len(texts) - 3),
    }
    assert [results[99][name] for name in ("similarity", "begin_word", "end_word")] == [
        1,
        150_000,
        150_020,
    ]
    assert [results[len(texts) - 4][name] for name in ("n_items", "item_id")] == [2, 0]
    assert len(results) == len(texts) + 5 and results[len(texts)]["item_id"] is None


@pytest.mark.parametrize("copies", [1, 3000])
def test_detects_edited_copies_in_fully_contaminated_corpus(spark, copies):
    item = generate_text(1, 40, 10**6)
    documents_df = make_documents_df(
        spark, [(seed, apply_random_edits(item, 8, seed)) for seed in range(copies)]
    )
    assert (
        find_leaks(
            documents_df, make_documents_df(spark, [(1, item)], "item_id")
        ).count()
        == copies
    )


def reference_leak_scores(texts, items):
    """Return the alignment score of every (doc_id, item_id) pair that meets the leak threshold."""
    scores = {}
    for doc_id, text in enumerate(map(words, texts)):
        for item_id, item in enumerate(map(words, items)):
            if (score := alignment_score(item, text)) >= MATCH * min(
                max(0.4 * len(item), 8), 20, len(item)
            ):
                scores[doc_id, item_id] = score
    return scores


def run_leak_detection(spark, texts, items, column="score"):
    rows = collect_records(
        find_leaks(
            make_documents_df(spark, [*enumerate(texts)]),
            make_documents_df(spark, [*enumerate(items)], "item_id"),
        )
    )
    leaks = {(row["doc_id"], row["item_id"]): row[column] for row in rows}
    assert len(leaks) == len(rows)
    return leaks


@pytest.mark.parametrize("sharing", [50, 51])
def test_shared_passage_matches_every_item_containing_it(spark, sharing):
    # The passage, questions and edits are synthetic test data.
    passage = generate_text(1, 100, 10**6)
    items = [f"{passage} {generate_text(10 + n, 15, 10**6)}" for n in range(sharing)]
    texts = [
        passage,
        passage,
        apply_random_edits(passage, 15, 1),
        " ".join(passage.split()[40:60]),
        items[7],
        generate_text(2, 50),
    ]
    expected = reference_leak_scores(texts, items)
    actual = run_leak_detection(spark, texts, items)
    assert len(actual) == len(expected) == 5 * sharing and actual == expected


def test_partial_copies_match_every_id_of_a_duplicated_item(spark):
    item = generate_text(1, 100, 10**6)
    items = [item] * 50 + [item.upper()]
    texts = [" ".join(item.split()[start : start + 20]) for start in range(0, 81, 10)]
    actual = run_leak_detection(spark, texts, items)
    assert len(actual) == len(texts) * len(items) and actual == reference_leak_scores(
        texts, items
    )


def test_identical_passages_report_per_document_offsets(spark):
    item = generate_text(1, 20, 10**6)
    texts = [
        f"{'before ' * offset}{item}{' after' * 200} " * 2 for offset in (0, 100, 250)
    ]
    assert run_leak_detection(spark, texts, [item], "begin_word") == {
        (0, 0): 0,
        (1, 0): 100,
        (2, 0): 250,
    }


@pytest.mark.parametrize("others", [10, 2000])
def test_detects_copy_seeded_only_by_common_words_at_any_corpus_size(spark, others):
    # Synthetic data: every third word is corrupted, so only the first trigram remains intact.
    item = ["one", "of", "the", *(f"rare{n}" for n in range(37))]
    edited_copy = " ".join(
        "edit" if position and position % 3 == 0 else word
        for position, word in enumerate(item)
    )
    texts = [
        edited_copy,
        *(f"the one {generate_text(n, 17)} of" for n in range(others)),
    ]
    items = [" ".join(item)]
    assert (
        run_leak_detection(spark, texts, items)
        == reference_leak_scores([edited_copy], items)
        == {(0, 0): 42}
    )


def test_detects_full_and_partial_copies_of_very_long_item(spark):
    item = generate_text(1, 5000, 10**6).split()
    texts = [item, item[3000:3030], item[100:104] + item[4000:4004]]
    documents_df = make_documents_df(
        spark,
        [
            (doc_id, " ".join(["before", *text, "after"]))
            for doc_id, text in enumerate(texts)
        ],
    )
    leaks = collect_by_id(
        find_leaks(
            documents_df, make_documents_df(spark, [(1, " ".join(item))], "item_id")
        )
    )
    assert {
        doc_id: (row["score"], row["begin_word"]) for doc_id, row in leaks.items()
    } == {0: (10_000, 1), 1: (60, 1)}


def test_long_copy_with_single_seed_is_fully_aligned(spark):
    # Synthetic data: after the first trigram, every third word is corrupted.
    item = [f"rare{n}" for n in range(600)]
    edited_copy = " ".join(
        "edit" if position and position % 3 == 0 else word
        for position, word in enumerate(item)
    )
    padded_copy = " ".join(
        f"{word} filler" if position > 2 else word
        for position, word in enumerate(item[300:350])
    )
    texts = [edited_copy, padded_copy]
    items = [" ".join(item), " ".join(item[300:350])]
    actual = run_leak_detection(spark, texts, items)
    assert actual.items() <= reference_leak_scores(
        texts, items
    ).items() and actual.keys() == {(0, 0), (1, 0), (1, 1)}


def test_common_phrase_avoids_candidate_explosion_without_missing_frequently_copied_items(
    spark, monkeypatch
):
    phrase = "which one of the following is true of the"
    original_pairs = decontamination._pairs
    pair_counts = []

    def spy_pairs(*args):
        pair_counts.append(original_pairs(*args).count())
        return original_pairs(*args)

    def make_unique_words(prefix, count):
        return " ".join(f"{prefix}x{position}" for position in range(count))

    monkeypatch.setattr(decontamination, "_pairs", spy_pairs)
    items = [
        f"{make_unique_words(f'i{n}', 20)} {phrase} {make_unique_words(f'j{n}', 20)}"
        for n in range(400)
    ]

    def make_snippet(n):
        """Return item 0 with fixed edits, item 1 with per-copy edits at the same positions, or just the phrase."""
        replacement = ["edit", f"edit{n}", None][min(n // 200, 2)]
        item_words = items[n // 200].split()
        return (
            " ".join(
                replacement if position % 4 == 3 else word
                for position, word in enumerate(item_words)
            )
            if replacement
            else phrase
        )

    texts = [
        f"{make_unique_words(f'd{n}', 30)} {make_snippet(n)} {make_unique_words(f'e{n}', 30)}"
        for n in range(1200)
    ]
    assert run_leak_detection(spark, texts, items).keys() == {
        (n, n // 200) for n in range(400)
    }
    # The phrase is a seed only for item 1, whose item-specific words are nearly as frequent in the corpus.
    assert pair_counts == [len(texts)]


def test_high_recall_on_edited_copies_of_many_items_with_common_phrases(spark):
    rng = random.Random(1)
    phrases = [generate_text(seed, 5, 30) for seed in range(40)]

    def make_text_with_phrases(seed, num_parts):
        return " ".join(
            f"{rng.choice(phrases)} {generate_text(100 * seed + part, 5, 20_000)}"
            for part in range(num_parts)
        )

    items = [make_text_with_phrases(n, 5) for n in range(2100)]
    copies = [
        apply_random_edits(item, 5 + 5 * (n % 3), n) for n, item in enumerate(items)
    ]
    texts = [
        f"{make_text_with_phrases(5000 + n, 2)} {copy} {make_text_with_phrases(9000 + n, 2)}"
        for n, copy in enumerate(copies)
    ]
    word_hashes = [
        [[hash(word) for word in words(text)] for text in side]
        for side in (items, texts)
    ]
    expected_scores = smith_waterman(
        np.array(word_hashes[0]),
        np.array([row + [0] * (110 - len(row)) for row in word_hashes[1]]),
    )[0]
    actual = run_leak_detection(spark, texts, items)
    for edit_level in range(3):
        recall = np.mean(
            [
                actual.get((n, n)) == expected_scores[n]
                for n in range(edit_level, len(items), 3)
                if expected_scores[n] >= 40
            ]
        )
        assert recall >= 0.99


def test_flags_exactly_the_sample_corpus_documents_containing_an_item(
    spark, medium_corpus
):
    items = [" ".join(words(row["text"])) for row in table(medium_corpus, "benchmark")]
    texts = {
        row["doc_id"]: " ".join(words(row["text"]))
        for row in table(medium_corpus, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    actual = collect_by_id(queries.benchmark_contamination(spark, medium_corpus))
    assert (
        any(expected.values())
        and {doc_id: row["contaminated"] for doc_id, row in actual.items()} == expected
    )


def test_empty_corpus_or_benchmark_returns_no_leaks(spark):
    rows = [(1, generate_text(1, 30))]
    assert find_leaks(
        make_documents_df(spark, rows), make_documents_df(spark, [], "item_id")
    ).isEmpty()
    assert find_leaks(
        make_documents_df(spark, []), make_documents_df(spark, rows, "item_id")
    ).isEmpty()
