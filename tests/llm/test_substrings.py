"""Tests for substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from ledgerframe.llm.relative_lz import Reference
from ledgerframe.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    NO_BROADCAST_SETTINGS,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    split_words,
)
from tests.support import collect_multiset, settings


def reference_substring_dedup(rows: list[tuple], window: int = 50) -> list[tuple]:
    """Return (``doc_id``, ``n_words``, ``n_removed``, ``kept_text``) for each input row."""

    def build_ngrams(words):
        return [" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_doc_id_by_ngram, results = {}, []
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in build_ngrams(split_words(text)):
            min_doc_id_by_ngram.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for i, ngram in enumerate(build_ngrams(words)):
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id:
                removed_positions.update(range(i, i + window))
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), kept_text))
    return results


@examples(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.text("ab", max_size=14), max_size=4),
    st.text("aabbc"),
    st.integers(1, 6),
)
def test_factors_are_greedy_and_spans_exactly_cover_matching_windows(
    passages, text, window
):
    reference = Reference()
    reference_text = " ".join(passages)
    for passage in passages:
        reference.add(passage)

    for start, end, _state in reference.factors(text):
        assert text[start:end] in reference_text or end == start + 1
        assert end == len(text) or text[start : end + 1] not in reference_text
    match_starts = [
        i
        for i in range(len(text) - window + 1)
        if text[i : i + window] in reference_text
    ]
    assert {
        i for span in reference.duplicate_spans(text, window) for i in range(*span)
    } == {i + offset for i in match_starts for offset in range(window)}


@pytest.mark.parametrize(("window", "block_passages"), [(50, 2048), (50, 3), (4, 20)])
def test_substring_dedup_matches_brute_force(spark, window, block_passages):
    rng = random.Random(10)
    shared = generate_words(rng, 120)
    original = generate_words(rng, 400)
    texts = [apply_random_edits(rng, original, rng.randrange(8)) for _ in range(15)]
    for length in [49, 50, 51, *range(55, 120, 5)]:
        start = rng.randrange(120 - length)
        texts.append(
            generate_words(rng, rng.randrange(60))
            + shared[start : start + length]
            + generate_words(rng, 9)
        )
    texts += [
        shared * 3,
        ["a"] * 49,
        ["a"] * 50,
        ["a", "b"] * 200,
        generate_words(rng, 60_000) + shared,
    ]
    texts = [rng.choice([" ", "\n\t"]).join(words) for words in texts] + list(
        EDGE_CASE_TEXTS
    )
    rows = list(zip(rng.sample(range(-20, 99), len(texts)), texts))
    rows += [
        rows[0],
        (rows[1][0], texts[2]),
        (None, texts[0]),
        (-50, texts[3]),
        (-50, texts[4]),
    ]
    docs_df = documents(spark, rows, "words", "spans", "text_key", "n_words", "row")

    with settings(spark, NO_BROADCAST_SETTINGS if block_passages == 3 else {}):
        deduplicated_df = remove_repeated_passages(docs_df, window, block_passages)
        actual = collect_multiset(
            deduplicated_df, "doc_id", "n_words", "n_removed", "kept_text"
        )

    assert actual == Counter(reference_substring_dedup(rows, window))
    assert {"words", "spans", "text_key", "row"} < set(deduplicated_df.columns)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
