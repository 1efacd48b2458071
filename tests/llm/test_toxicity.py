"""Tests for toxicity classifier chains, using synthetic texts and placeholder toxic words."""

from __future__ import annotations

import random

import pytest

from ledgerframe.llm.toxicity import TrainingConfig, fit_chain, score_toxicity
from ledgerframe.sources.database import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_extra_columns,
)
from tests.support import collect_by_key

LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]


def generate_labelled_texts(
    num_docs: int, seed: int
) -> tuple[list[tuple], list[tuple]]:
    rng, docs, labels = random.Random(seed), [], []
    for doc_id in range(num_docs):
        is_insult = rng.random() < 0.1
        is_threat = rng.random() < 0.1
        words = generate_words(rng, rng.randint(5, 80))
        words += [f"Blork{rng.choice('aeiouy')}{rng.randrange(99)}!"] * is_insult + [
            "zapp"
        ] * is_threat
        docs.append((doc_id, " ".join(rng.sample(words, len(words)))))
        labels.append(
            (doc_id, int(is_insult), int(is_threat), int(is_insult or is_threat))
        )
    return docs, labels


@pytest.fixture(scope="module")
def chain(spark):
    docs, labels = generate_labelled_texts(900, seed=13)
    docs += [docs[0], (None, "zapp"), (2000, None), (2001, "zapp")]
    labels += [
        labels[1],
        (None, 1, 1, 1),
        (2000, 0, 0, 0),
        (2001, None, 1, None),
        (2002, 1, 1, 1),
    ]
    labels_df = with_extra_columns(
        create_literal_table(spark, labels, LABELS_SCHEMA), "text", "label_0"
    )
    docs_df = documents(spark, docs, "toxic", "key", "cues")
    return fit_chain(docs_df, labels_df, CATEGORIES, TrainingConfig(max_documents=800))


def test_predictions_match_held_out_labels(spark, chain):
    docs, labels = generate_labelled_texts(500, seed=14)

    scored_df = score_toxicity(
        documents(spark, docs, "probabilities", "is_toxic"), chain, ["toxic"]
    )

    rows = sorted(scored_df.collect())
    assert [(row.doc_id, *map(round, row.probabilities)) for row in rows] == labels
    assert [row.is_toxic for row in rows] == [label[-1] == 1 for label in labels]


def test_sparsely_labelled_category_is_learned_from_upstream_classifier(spark):
    # The second category has one labelled text per word, too few to select its own cue features.
    docs = [
        (n, f"{n % 200:03d} x{n}" if n % 200 < 20 else f"x{n}") for n in range(1600)
    ]
    labels = [(n, n % 200 < 20, n < 20 if n < 200 else None) for n in range(1600)]
    labels_df = create_literal_table(
        spark, labels, "doc_id long, insult boolean, toxic boolean"
    )

    model = fit_chain(documents(spark, docs), labels_df, ["insult", "toxic"])

    scored_df = score_toxicity(
        documents(spark, [(1, "007 new"), (2, "new")]), model, ["toxic"]
    )
    assert not model.links["toxic"].cue_weights.any()
    assert model.links["toxic"].chain_weights[1] > 2
    assert collect_by_key(scored_df, "doc_id", "is_toxic") == {1: True, 2: False}


def test_long_text_is_flagged_for_trailing_toxic_passage_but_not_single_word(
    spark, chain
):
    long_text = " ".join(generate_words(random.Random(15), 100_000))
    rows = [(None, text) for text in (*EDGE_CASE_TEXTS, long_text, f"{long_text} zapp")]
    rows += [(1, long_text + " ZAPP" * 60)] * 2

    scored_df = score_toxicity(documents(spark, rows), chain, ["toxic"])

    assert [
        row.doc_id for row in scored_df.where("is_toxic IS NOT FALSE").collect()
    ] == [1, 1]


def test_detects_short_toxic_passage_at_any_offset_in_long_text(spark, chain):
    rng = random.Random(17)
    clean_words = generate_words(rng, 100_000)
    passage = ["zapp", *generate_words(rng, 9)] * 5
    rows = [
        (pos, " ".join(clean_words[:pos] + passage + clean_words[pos:]))
        for pos in (0, 380, 50_001, 100_000)
    ]
    rows += [(-1, " ".join(passage)), (-2, " ".join(clean_words))]

    scored_df = score_toxicity(documents(spark, rows), chain, ["toxic"])

    assert collect_by_key(scored_df, "doc_id", "is_toxic") == {
        doc_id: doc_id != -2 for doc_id, _text in rows
    }


def test_overfitted_category_gets_low_chain_weight(spark):
    # Each cue feature occurs in five texts, the minimum support, so holding one out drops it.
    docs = [(n, f"{n // 5:03d} x{n}" if n < 60 else f"x{n}") for n in range(600)]
    labels_df = create_literal_table(
        spark, [(n, *[int(n < 60)] * 3) for n in range(600)], LABELS_SCHEMA
    )

    model = fit_chain(documents(spark, docs), labels_df, ["insult", "toxic"])

    assert (
        score_toxicity(documents(spark, docs[:1]), model, ["insult"]).first().is_toxic
    )
    assert model.links["toxic"].chain_weights[1] < 0.5


def test_model_trained_without_labels_flags_nothing(spark):
    model = fit_chain(
        documents(spark, []), create_literal_table(spark, [], LABELS_SCHEMA), CATEGORIES
    )

    assert (
        not score_toxicity(documents(spark, [(1, "zapp")]), model, CATEGORIES)
        .first()
        .is_toxic
    )
    assert score_toxicity(documents(spark, []), model, CATEGORIES).collect() == []
