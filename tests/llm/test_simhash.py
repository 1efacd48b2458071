"""Tests for SimHash fingerprints and connected components against an all-pairs reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from ledgerframe.llm import simhash
from ledgerframe.sources.database import create_literal_table
from tests.llm.corpus import (
    NO_BROADCAST_SETTINGS,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    reference_connected_components,
    split_words,
)
from tests.support import collect_multiset, collect_by_key, settings


def plain_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_simhash_components(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    pairs = combinations(fingerprints.items(), 2)
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if (left ^ right).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def test_near_duplicate_classes_match_brute_force(spark):
    rng = random.Random(2)
    originals = [generate_words(rng, 400) for _ in range(8)]
    texts = [
        " ".join(apply_random_edits(rng, words, rng.randint(0, 4)))
        for words in originals * 8
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "ONE",
        "é",
        "É",
        "two words",
        " ".join(generate_words(rng, 70_000)),
    ]
    expected = dict(enumerate(map(plain_fingerprint, texts)))

    components_df = simhash.near_duplicate_classes(
        documents(spark, enumerate(texts), "fingerprint")
    )

    actual = collect_by_key(components_df, "doc_id", "fingerprint", "component_id")
    assert {doc_id: row[0] % 2**64 for doc_id, row in actual.items()} == expected
    assert {
        doc_id: row[1] for doc_id, row in actual.items()
    } == reference_simhash_components(expected)


@pytest.mark.parametrize(("distance", "segments"), [(4, 2), (4, 3), (7, 4)])
def test_tiling_skewed_buckets_preserves_components(spark, distance, segments):
    rng, fingerprints = random.Random(segments), []
    for cluster_size, max_flips in [(250, distance)] + [(2, distance // 2 + 1)] * 100:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flipped_bits = rng.sample(range(64), rng.randint(max_flips - 2, max_flips))
            fingerprints.append(centre ^ sum(1 << bit for bit in flipped_bits))
    signed_rows = [
        (doc_id, value - (value >> 63 << 64))
        for doc_id, value in enumerate(fingerprints)
    ]
    fingerprints_df = create_literal_table(
        spark, signed_rows, "doc_id long, fingerprint long"
    )

    with settings(
        spark,
        NO_BROADCAST_SETTINGS | {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"},
    ):
        components_df = simhash.group_fingerprints(
            fingerprints_df, distance, segments, tile_rows=16
        )
        actual = collect_by_key(components_df, "doc_id", "component_id")

    assert actual == reference_simhash_components(
        dict(enumerate(fingerprints)), distance
    )


def test_dedup_keeps_one_row_per_component_with_duplicate_and_null_ids(spark):
    rows = [(3, "a b"), (1, "A b"), (1, "a B"), (2, "c"), (2, "c"), (2, "other text")]
    rows += [(None, "c"), (None, "alone"), (None, "alone"), (5, None), (6, "")]
    docs_df = documents(spark, rows, "row", "identity", "component_id")

    deduplicated_df = simhash.drop_near_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(
        deduplicated_df.selectExpr("doc_id", "lower(text)")
    ) == Counter([(1, "a b"), (2, "c"), (2, "other text"), (None, "alone"), (5, None)])


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []
