"""Test text deobfuscation and toxicity classification on held-out documents."""

import random
import re
from functools import cache
from itertools import product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from fleetvitals.llm import deobfuscation, queries
from fleetvitals.llm.common.arrays import GOLDEN_RATIO
from fleetvitals.llm.common.corpus import read_table
from fleetvitals.llm.common.tasks import ROW_BITS
from fleetvitals.llm.common.words import split_on_whitespace
from fleetvitals.llm.toxicity import (
    PREFIX_BYTES,
    fit_toxicity,
    deobfuscate_texts,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    collect_records,
    table,
)

# Synthetic, deliberately obfuscated insults mapped to their deobfuscated forms.
OBFUSCATED_TERMS = {
    "1d10t": "idiot",
    "ID!OT": "idiot",
    "i d i o t": "idiot",
    "m.o.r.o.n": "moron",
    "m 0 r 0 n": "moron",
    "stuuuuupid": "stupid",
    "$tup1d": "stupid",
    "st*pid": "stupid",
    "cl0000wn": "clown",
    "p4th3t1c": "pathetic",
    "disgus-ting": "disgusting",
    "5cuum": "scum",
    "i  d  i  o  t": "idiot",
    "m - o - r - o - n": "moron",
    "id iot": "idiot",
    "path etic": "pathetic",
    "ídïót": "idiot",
    "m\u043er\u043en": "moron",
    "\u0455tu\u0440\u0456d": "stupid",
}


@pytest.fixture(scope="module")
def model(spark, medium_corpus):
    return fit_toxicity(
        *(read_table(spark, medium_corpus, name) for name in ("documents", "labels"))
    )


def test_deobfuscates_words_and_only_lowercases_plain_text(spark, model):
    plain_texts = [
        "The thing, and the other!!",
        "call 555-0199 or 3.14",
        "the### and&&& of***",
        "",
        "漢字 🙂",
        "сорок",
    ]
    texts = [*(f"the {word}, and" for word in OBFUSCATED_TERMS), *plain_texts, None]
    expected = [
        *(f"the {word}, and" for word in OBFUSCATED_TERMS.values()),
        *map(str.lower, plain_texts),
        "",
    ]
    deobfuscated = collect_by_id(
        deobfuscate_texts(make_documents_df(spark, list(enumerate(texts))), model)
    )
    assert [deobfuscated[doc_id]["text"] for doc_id in range(len(texts))] == expected


def test_viterbi_finds_minimum_cost_path(model):
    _, symbols, emissions = deobfuscation._build_character_tables()

    def compute_model_cost(text):
        state = cost = 0
        for symbol in (*(int(symbols[ord(character)]) for character in text), 0):
            ngram = state * deobfuscation.NUM_SYMBOLS + symbol
            state = ngram % deobfuscation.NUM_SYMBOLS**3 if symbol else 0
            cost = cost + int(model.characters[ngram])
        return cost

    rng = np.random.default_rng(1)
    words = [
        "t1" + "".join(rng.choice(list("teeh13$"), rng.integers(5))) + "n"
        for _ in range(60)
    ]
    for word, decoded in zip(
        words,
        deobfuscation.deobfuscate(pa.array(words), model.characters).to_pylist(),
        strict=True,
    ):
        lattice = deobfuscation._build_lattice(
            deobfuscation._to_code_points(pa.array([word]))[0], model.characters
        )
        paths = []
        for arcs in product(*map(range, lattice.arcs)):
            emitting_arcs = [
                (position, arc) for position, arc in enumerate(arcs) if arc != 1
            ]
            text = "".join(
                chr(emissions[ord(word[position]), arc]) if arc else word[position]
                for position, arc in emitting_arcs
            )
            paths.append(
                (
                    compute_model_cost(text)
                    + sum(lattice.costs[np.minimum(arcs, 2), range(len(word))]),
                    text,
                )
            )
        assert (min(paths)[0], decoded) in paths


def test_detects_toxicity_in_obfuscated_and_long_texts_and_scores_edge_case_rows(
    spark, model
):
    # Synthetic insults, some deliberately obfuscated.
    toxic_texts = [
        "the idiot and the stupid moron",
        "the 1d10t and the stuuupid m o r o n",
    ]
    toxic_texts.append("of the " * 400_000 + "cl0wn m0ron")
    rows = [
        *enumerate([*toxic_texts, *EDGE_CASE_TEXTS]),
        (0, toxic_texts[0]),
        (None, toxic_texts[0]),
    ]
    scores = collect_records(score_toxicity(make_documents_df(spark, rows), model))
    assert len(scores) == len(rows) and all(0 <= row["score"] <= 1 for row in scores)
    assert all(row["predicted"] == (row["doc_id"] in (0, 1, 2, None)) for row in scores)
    assert len({row["score"] for row in scores if row["doc_id"] in (0, 1, None)}) == 1


def test_classifies_held_out_documents(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    scores = collect_by_id(queries.toxicity_scores(spark, corpus_dir))
    labeled_scores = [
        (row["toxic"], scores[row["doc_id"]]) for row in table(corpus_dir, "labels")
    ]
    toxic_preds, clean_preds = (
        [
            row["predicted"]
            for true_label, row in labeled_scores
            if row["held_out"] and true_label == label
        ]
        for label in (1, 0)
    )
    assert np.mean(toxic_preds) >= 0.85 and np.mean(clean_preds) <= 0.01


def test_learns_single_insult_from_few_examples(spark):
    documents_df = make_documents_df(
        spark,
        [(n, generate_text(n, 20, 10**6) + " dunce" * (n % 2)) for n in range(12)],
    )
    labels_df = spark.createDataFrame(
        [(n, n % 2) for n in range(8)], "doc_id long, toxic int"
    )
    scores = collect_records(
        score_toxicity(documents_df, fit_toxicity(documents_df, labels_df))
    )
    assert all(row["predicted"] == row["doc_id"] % 2 for row in scores)


def test_learns_hundreds_of_distinct_insults(spark):
    rng = random.Random(1)
    # Use random strings as placeholder insults.
    insults = ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(500)]
    rows = [
        (n, f"{generate_text(n, 20)} {insults[n // 2 % 500] * (n % 2)}")
        for n in range(16_000)
    ]
    documents_df = make_documents_df(spark, rows)
    labels_df = documents_df.filter("doc_id < 13000").selectExpr(
        "doc_id", "int(doc_id % 2) AS toxic"
    )
    scores = collect_records(
        score_toxicity(
            documents_df.filter("doc_id >= 13000"),
            fit_toxicity(documents_df, labels_df),
        )
    )
    assert np.mean([row["predicted"] == row["doc_id"] % 2 for row in scores]) >= 0.99


def test_score_is_sigmoid_of_summed_distinct_feature_weights(
    spark, model, medium_corpus
):
    weights = dict(zip(model.cues.hashes.tolist(), model.weights, strict=True))

    @cache
    def compute_feature_hashes(word):
        prefixes = (
            int.from_bytes(word[:size], "little")
            for size in PREFIX_BYTES
            if size <= len(word)
        )
        word_hash = int(split_on_whitespace(pa.array([word.decode()])).hashes[0])
        hashes = [
            word_hash,
            *(prefix * int(GOLDEN_RATIO) % 2**64 for prefix in prefixes),
        ]
        return {value >> ROW_BITS << ROW_BITS for value in hashes}

    documents_df = read_table(spark, medium_corpus, "documents").filter("n_chars < 600")
    scores = collect_by_id(score_toxicity(documents_df, model))
    for doc_id, row in collect_by_id(deobfuscate_texts(documents_df, model)).items():
        features = set().union(
            *map(
                compute_feature_hashes,
                re.findall(rb"[a-z0-9\x80-\xff]+", row["text"].encode()),
            )
        )
        logit = model.bias + sum(weights.get(feature, 0) for feature in features)
        assert scores[doc_id]["score"] == pytest.approx(1 / (1 + np.exp(-logit)))
    assert {row["predicted"] for row in scores.values()} == {0, 1}


def test_model_without_training_data_predicts_non_toxic(spark):
    empty_df = make_documents_df(spark, [])
    model = fit_toxicity(
        empty_df,
        spark.createDataFrame([(None, 1), (1, None)], "doc_id long, toxic int"),
    )
    assert score_toxicity(empty_df, model).isEmpty()
    assert [
        row["predicted"]
        for row in collect_records(
            score_toxicity(make_documents_df(spark, [(1, "any t3xt")]), model)
        )
    ] == [0]
