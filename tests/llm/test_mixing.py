"""Tests for source mixing, using a sequential pass over each sorted source as the reference."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from ledgerframe.llm import mixing
from ledgerframe.sources.database import create_literal_table
from tests.llm.corpus import (
    NO_BROADCAST_SETTINGS,
    EDGE_CASE_TEXTS,
    generate_words,
    with_extra_columns,
    split_words,
)
from tests.support import collect_multiset, collect_by_key, settings

SCHEMA = "doc_id long, source string, text string"


def test_excess_budget_of_capped_sources_is_redistributed_by_weight():
    sizes = {"a": 10, "b": 30, "c": 960, "empty": 0, None: 0}
    weights = {"a": 5, "b": 1, "c": 6, "empty": 9}

    assert mixing.source_targets(sizes, weights, 1000, 3) == sizes | {
        "a": 30,
        "b": 90,
        "c": 880,
    }
    cycled_weights = mixing.repeating_weights((5, 2))([None, "é", "a", "Z"])
    assert cycled_weights == {"Z": 5, "a": 2, "é": 5, None: 2}
    with pytest.raises(ValueError, match="negative"):
        mixing.source_targets(sizes, {"a": -1}, 10, 3)


def test_each_source_is_sampled_to_exact_budget_in_hash_order(spark):
    rng = random.Random(12)
    sources = rng.choices(["hot", "a", "b", "tiny", None], [60, 15, 15, 1, 9], k=600)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n ".join(generate_words(rng, rng.randrange(40))) for _ in range(593)),
    ]
    rows = list(zip(range(600), sources, [*texts, " ".join(generate_words(rng, 9000))]))
    docs = with_extra_columns(
        create_literal_table(spark, rows, SCHEMA), "key", "rest", "Size", "row"
    )
    weights = {"hot": 1, "a": 2, "tiny": 5, None: 1}

    with settings(spark, NO_BROADCAST_SETTINGS):
        plan = mixing.plan_mix(docs, weights)
    plan_rows = plan.withColumn("order", xxhash64(lit(0), "doc_id", "text")).collect()

    expected, sizes = Counter(), Counter()
    for row in plan_rows:
        sizes[row.source] += len(split_words(row.text))
    for source, target in mixing.source_targets(
        sizes, weights, sizes.total(), 3
    ).items():
        source_rows, remaining = [
            row for row in plan_rows if row.source == source
        ], round(target)
        assert {(row.source_size, row.target) for row in source_rows} == {
            (sizes[source], float(target))
        }
        for row in sorted(source_rows, key=lambda row: row.order) * 3:
            expected[row.doc_id] += (
                num_words := min(remaining, len(split_words(row.text)))
            )
            remaining -= num_words
    assert {row.doc_id: row.taken for row in plan_rows} == dict(expected)

    emitted = Counter()
    for row in mixing.apply_mix(plan).collect():
        assert rows[row.doc_id][2].startswith(row.text) and row.key == "extra"
        emitted[row.doc_id] += len(split_words(row.text))
    assert emitted == expected
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_by_key(
            mixing.plan_mix(docs, weights), "doc_id", "taken"
        ) == dict(expected)


def test_duplicate_rows_are_truncated_equally(spark):
    docs = create_literal_table(spark, [(None, "a", "one two three four")] * 3, SCHEMA)

    mixed = mixing.apply_mix(mixing.plan_mix(docs, {"a": 1}, total_words=19))

    assert collect_multiset(mixed, "epoch", "text") == {
        (1, "one two three four"): 3,
        (2, "one two"): 3,
    }


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_nothing_is_sampled_from_corpus_without_words(spark, rows):
    plan = mixing.plan_mix(
        create_literal_table(spark, rows, SCHEMA), mixing.repeating_weights([1])
    )

    assert [row[3:] for row in plan.collect()] == [(0, 0, 0.0, 0)] * len(rows)
