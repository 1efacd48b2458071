"""Tests for the edit distance embedding, LSH banding and candidate pair verification."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, count

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerframe.llm import edit_embedding
from ledgerframe.llm.edit_embedding import (
    EditEmbedding,
    edit_distance,
    text_to_symbols,
    to_hex,
)
from ledgerframe.llm.fingerprints import compare_texts, edit_distance_classes
from ledgerframe.sources.database import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    reference_connected_components,
)
from tests.support import collect_multiset, collect_by_key

EMBEDDING = EditEmbedding()


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (a != b)))
    return row[-1]


def plain_sketch(text: str) -> list[int]:
    """Compute a reference sketch by stepping through each random walk without vectorization."""
    symbols = text_to_symbols(text)
    sampled = np.full((EMBEDDING.walks, EMBEDDING.samples), symbols[-1])
    samples_by_step = defaultdict(list)
    for walk, step, sample, _until in EMBEDDING.draws.tolist():
        samples_by_step[walk, step].append(sample)
    for walk in range(EMBEDDING.walks):
        pos = 0
        for step in count():
            if pos == len(text):
                break
            for sample in samples_by_step.get((walk, step), ()):
                sampled[walk, sample] = symbols[pos]
            pos += (
                int(EMBEDDING.coins[step % len(EMBEDDING.coins), symbols[pos]]) >> walk
                & 1
            )
    return [EMBEDDING.digits[index] for index in enumerate(sampled.ravel())]


def test_batched_sketches_match_reference():
    rng = random.Random(3)
    texts = [
        " ".join(generate_words(rng, length)) for length in (*range(5, 100, 4), 900)
    ]
    texts += [text or "" for text in EDGE_CASE_TEXTS]

    assert EMBEDDING.sketch(texts).tolist() == list(map(plain_sketch, texts))


def test_sketch_is_batch_independent_at_block_boundaries_and_after_random_bits_wrap():
    full_text = " ".join(generate_words(random.Random(5), 4000))
    lengths = (0, 1, 127, 128, 129, 256, 4500, 4608, 4700, 4800, 4900, 9000)
    texts = [
        full_text[offset : offset + length] for offset, length in enumerate(lengths)
    ]
    expected = list(map(plain_sketch, texts))

    assert EMBEDDING.sketch(texts).tolist() == expected
    assert EMBEDDING.sketch(texts * 30).tolist() == expected * 30
    assert [EMBEDDING.sketch([text])[0].tolist() for text in texts] == expected


def test_similarity_decreases_with_edits_and_is_robust_to_shifts():
    rng = random.Random(4)
    originals = [generate_words(rng, 600) for _ in range(20)]
    sketches = EMBEDDING.sketch([" ".join(words) for words in originals])

    def mean_similarity(transform) -> float:
        transformed = [" ".join(transform(words)) for words in originals]
        return np.mean(EMBEDDING.sketch(transformed) == sketches)

    scores = [
        mean_similarity(lambda words, n=n: apply_random_edits(rng, words, n))
        for n in (0, 1, 5, 200)
    ]
    unrelated_score = mean_similarity(lambda words: generate_words(rng, len(words)))
    assert scores[0] == 1 > scores[1] > scores[2] > 0.5 > scores[3] > unrelated_score
    assert unrelated_score < 0.2
    assert mean_similarity(lambda words: ["x", *words]) > 0.8
    assert (
        0.5
        < mean_similarity(lambda words: words[:300] + generate_words(rng, 300))
        < 0.65
    )


@settings(max_examples=400, deadline=None, database=None)
@given(st.text("ab😀", max_size=24), st.text("ab😀", max_size=24), st.integers(0, 26))
def test_edit_distance_is_exact_within_limit(left, right, limit):
    expected = levenshtein(left, right)

    assert edit_distance(left, right, limit) == (
        expected if expected <= limit else None
    )


def test_compare_texts_compares_each_column_with_the_first(spark):
    long_text = " ".join(generate_words(random.Random(5), 8000))
    rows = [
        (1, None, ""),
        (2, long_text, long_text[:-9] + "!" + long_text[-8:]),
        (3, "one", "six"),
    ]
    pairs = create_literal_table(spark, rows, "id int, a string, b string").orderBy(
        "id"
    )

    empty, near, far = (
        row[0] for row in pairs.select(compare_texts(["a", "b"])).collect()
    )

    assert empty[0] == empty[1] and empty[1][1:] == (1, 64, 0)
    assert near[0].fingerprint == to_hex(EMBEDDING.sketch([long_text]))[0]
    assert (near[1].distance, far[1].shared_bands, far[1].distance) == (1, 0, None)


def test_scalar_and_vectorized_edit_distance_match_reference(monkeypatch):
    rng = random.Random(7)
    for _pair in range(150):
        words = generate_words(rng, rng.randint(6, 30))
        left = " ".join(words)
        right = " ".join(apply_random_edits(rng, words, rng.randint(1, 5)))
        short_pair = [
            "".join(rng.choices("ab😀", k=rng.randrange(7))) for _side in range(2)
        ]
        for pair in ((left, right), short_pair):
            expected = levenshtein(*pair)
            for edit_threshold in (-1, 1000):
                monkeypatch.setattr(edit_embedding, "_FEW_EDITS", edit_threshold)
                for limit in (max(expected - 1, 0), expected, expected + 9):
                    assert edit_distance(*pair, limit) == (
                        expected if expected <= limit else None
                    )


def test_classes_match_connected_components_of_verified_candidate_pairs(spark):
    rng = random.Random(6)
    originals = [generate_words(rng, 200) for _ in range(6)]
    texts = [" ".join(words) for words in originals]
    texts += [
        " ".join(apply_random_edits(rng, words, 1))
        for words in originals + originals[:1] * 30
    ]
    texts += [
        " ".join(words[:180] + generate_words(rng, 20)) for words in originals
    ] + ["", "x"]
    bands = EMBEDDING.band_keys(EMBEDDING.sketch(texts))

    def is_near_duplicate(a: int, b: int) -> bool:
        limit = int(0.02 * max(len(texts[a]), len(texts[b])))
        return (bands[a] == bands[b]).any() and edit_distance(
            texts[a], texts[b], limit
        ) is not None

    ids = range(len(texts))
    expected = reference_connected_components(
        ids, [pair for pair in combinations(ids, 2) if is_near_duplicate(*pair)]
    )
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1]), (99, None)]

    classes = edit_distance_classes(
        documents(spark, rows, "node", "class_id"), max_edit_share=0.02
    )

    assert [expected[doc_id] for doc_id in range(6, 12)] == list(range(6))
    assert len(set(expected.values())) == 14
    assert collect_multiset(classes) == Counter(
        [*expected.items(), (0, 0), (None, 1), (99, texts.index(""))]
    )


def make_corrupted_copy(
    rng: random.Random, length: int, edit_rate: float
) -> tuple[str, str, int]:
    """Return a random text, a corrupted copy and their edit distance (one edit per ``#``)."""
    text = " ".join(generate_words(rng, length // 3 + 1))[:length]
    chars = list(text)
    num_edits = int(edit_rate * length)
    for pos in rng.sample(range(length), num_edits):
        chars[pos] = rng.choice(["#", f"#{text[pos]}"])
    return text, "".join(chars), num_edits


def assert_near_duplicates_found(spark, cases: list[tuple[str, str, int]]) -> None:
    pairs = create_literal_table(spark, cases, "a string, b string, edits int")
    docs = documents(spark, enumerate(text for case in cases for text in case[:2]))

    distances = pairs.select(
        "edits", compare_texts(["a", "b"])[1]["distance"]
    ).collect()
    classes = collect_by_key(edit_distance_classes(docs), "doc_id", "class_id")

    assert [row[1] for row in distances] == [row.edits for row in distances]
    assert classes == {doc_id: doc_id - doc_id % 2 for doc_id in range(2 * len(cases))}


def test_long_near_duplicates_are_verified_and_clustered(spark):
    rng = random.Random(8)
    lengths = [2_000, 10_000, 50_000, 100_000] * 3

    assert_near_duplicates_found(
        spark, [make_corrupted_copy(rng, length, 0.018) for length in lengths]
    )


def test_default_threshold_detects_heavily_edited_duplicates(spark):
    rng = random.Random(9)
    cases = [
        make_corrupted_copy(rng, n, edit_rate)
        for n in (60, 4_500, 30_000)
        for edit_rate in (0.04, 0.1)
    ]
    text = " ".join(generate_words(rng, 900))[:3000]

    assert_near_duplicates_found(spark, [*cases, (text, text[:2400] + "#" * 600, 600)])


@pytest.mark.parametrize("stride", [1, 7, 256])
def test_banded_edit_distance_is_exact_for_any_stride(monkeypatch, stride):
    for name, value in {
        "_FEW_EDITS": -1,
        "_WIDE_STRIP": 9,
        "_LONGEST_STRIDE": stride,
    }.items():
        monkeypatch.setattr(edit_embedding, name, value)
    rng = random.Random(stride)
    for _pair in range(40):
        words = generate_words(rng, rng.randint(25, 70))
        pair = [
            " ".join(apply_random_edits(rng, words, rng.randrange(20)))
            for _side in range(2)
        ]
        expected = levenshtein(*pair)
        for limit in (
            expected // 2,
            max(expected - 1, 0),
            expected,
            expected + 1,
            9 * expected,
        ):
            assert edit_distance(*pair, limit) == (
                expected if expected <= limit else None
            )


def test_empty_table_has_no_classes(spark):
    assert edit_distance_classes(documents(spark, [])).collect() == []
