"""Tests for the predefined corpus queries against brute-force references on a sample database."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ledgerframe.llm import queries, queries_sql
from ledgerframe.sources.database import Database
from tests.llm.test_bpe import pair
from tests.llm.test_neighbours import collect_rankings, recall_at_k
from tests.llm.test_pii import PATTERNS, plain_spans
from tests.llm.test_simhash import reference_simhash_components, plain_fingerprint
from tests.llm.test_substrings import reference_substring_dedup
from tests.support import assert_matches_sql, collect_multiset, collect_by_key


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@pytest.fixture(scope="module")
def texts(sample) -> dict[int, str]:
    rows = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def test_url_rule_verdicts_match_sql(spark, sample):
    verdicts_df = queries.url_verdicts(spark, sample).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "if(rule IS NULL, NULL, verdict) AS rule_verdict",
    )

    assert_matches_sql(verdicts_df.toArrow(), sample, queries_sql.URL_RULE_VERDICTS)


def test_embedding_neighbours_meet_recall_threshold(spark, sample):
    table = pq.read_table(f"{sample}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())

    rankings = collect_rankings(queries.embedding_neighbours(spark, sample))

    assert sorted(rankings) == list(range(0, len(vectors), 20))
    assert recall_at_k(rankings, vectors) >= 0.95


def test_token_digests_match_reference(spark, sample, texts):
    reference_tokenizer = pair(queries.VOCABULARY)[1]

    def compute_digests(text: str) -> tuple:
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        return (
            len(ids),
            sha256(np.array(ids, "<u4").tobytes()),
            sha256(reference_tokenizer.decode(ids, False)),
        )

    expected = Counter(
        (doc_id, *compute_digests(text)) for doc_id, text in texts.items()
    )
    assert collect_multiset(queries.token_digests(spark, sample)) == expected


def test_repeated_passages_match_reference(spark, sample, texts):
    expected = Counter(
        (*row[:3], sha256(row[3]))
        for row in reference_substring_dedup(list(texts.items()))
    )

    assert collect_multiset(queries.repeated_passages(spark, sample)) == expected


def test_pii_detection_matches_reference(spark, sample, texts):
    def summarise_pii(text: str) -> tuple:
        spans = plain_spans(text)
        counts = Counter(kind for kind, _start, _end in spans)
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        return *(counts[kind] for kind in PATTERNS), sha256(serialised_spans)

    expected = Counter((doc_id, *summarise_pii(text)) for doc_id, text in texts.items())
    assert (
        collect_multiset(queries.personal_data(spark, sample).drop("spans")) == expected
    )


def test_source_mix_meets_every_target(spark, sample):
    totals = (
        queries.source_mix(spark, sample)
        .groupBy("source", "source_size", "target")
        .agg(F.sum("size"), F.sum("taken"), expr("every(taken BETWEEN 0 AND 3 * size)"))
        .collect()
    )

    for _source, source_size, target, size, sampled_size, within_bounds in totals:
        assert (
            size == source_size and abs(sampled_size - target) <= 0.5 and within_bounds
        )
    assert sum(row.target for row in totals) == pytest.approx(
        sum(row[1] for row in totals)
    )


def test_toxicity_on_held_out_labels(spark, data_dir):
    tables = Database(spark, f"{data_dir}/sf0.1")
    is_held_out = col("doc_id") % 4 == 0

    scored_df = queries.classify_toxicity(
        tables["documents"], tables["labels"].where(~is_held_out)
    )

    confusion_matrix = collect_multiset(
        scored_df.join(tables["labels"].where(is_held_out), "doc_id"),
        "toxic",
        "is_toxic",
    )
    assert confusion_matrix[1, True] >= 0.95 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, True] <= 0.01 * confusion_matrix[0, False]


def test_simhash_components_match_reference(spark, sample, texts):
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts.items()}
    components = reference_simhash_components(fingerprints)

    result_df = queries.simhash_components(spark, sample)

    actual = collect_by_key(result_df, "doc_id", "fingerprint", "component_id")
    assert actual == {
        doc_id: (f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    }
