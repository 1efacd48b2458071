"""Tests for the corpus pipeline. All texts, addresses and toxic-word placeholders are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import concat, lit, raise_error

import corpus_pipeline
from ledgerframe.llm.queries import VOCABULARY
from ledgerframe.sources.store import TableStore
from tests.llm.corpus import documents, generate_words, split_words
from tests.llm.test_bpe import pair
from tests.support import collect_by_key

CONFLICTING_COLUMNS = ("size", "is_toxic", "row", "epoch", "token_ids")
DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
    | dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)


def write_corpus(corpus_dir, docs: list[dict], labels: list[dict]) -> str:
    pq.write_table(
        pa.Table.from_pylist(docs, DOCUMENTS_SCHEMA), corpus_dir / "documents.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(labels, LABELS_SCHEMA), corpus_dir / "labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(16)
    texts = {
        n: " ".join(generate_words(rng, 30) + ["zapp"] * (n % 10 == 9))
        for n in range(300)
    }
    texts[0] = " ".join(generate_words(rng, 3000)) + " write to ann@example.org"
    texts |= {
        300: f"{texts[0]} today",
        301: texts[1].replace("a", "A"),
        302: None,
        303: "",
    }
    docs = [
        {"doc_id": n, "text": texts[n], "source": "ab"[n % 2], "size": "x"}
        for n in texts
    ]
    docs += [docs[2], {"doc_id": None, "text": "without an id", "size": "x"}]
    labels = [
        {"doc_id": n, "quality": 1, "toxic": int(n % 10 == 9)} for n in range(200)
    ]

    result = corpus_pipeline.run(
        spark, write_corpus(tmp_path, docs, labels), str(tmp_path / "out")
    )

    store = TableStore(spark, str(tmp_path / "out"))
    stages = [
        pq.read_table(*store.folders(name).values())
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(stage.schema.equals(DOCUMENTS_SCHEMA) for stage in stages[:-1])
    filtered, deduped, redacted, mixed, _encoded = (
        stage.to_pylist() for stage in stages
    )
    non_toxic_ids = Counter([*(n for n in texts if n % 10 != 9), 2, None])
    assert Counter(row["doc_id"] for row in filtered) == non_toxic_ids
    assert Counter(row["doc_id"] for row in deduped) == non_toxic_ids - Counter(
        [2, 300, 301, 303]
    )
    [changed] = [
        row for row in redacted if row["text"] not in {row["text"] for row in deduped}
    ]
    assert (
        changed["text"].endswith("to [EMAIL]")
        and changed["n_chars"] == len(texts[0]) - 8
    )

    words_before, words_after = Counter(), Counter()
    for totals, rows in ((words_before, redacted), (words_after, mixed)):
        for row in rows:
            totals[row["source"]] += len(split_words(row["text"]))
    budget = words_before.total() - 9
    assert words_after == {
        "a": round(budget * 5 / 7),
        "b": round(budget * 2 / 7),
        None: 9,
    }
    assert all(
        row["size"] == "x" and row["n_chars"] == len(row["text"]) for row in mixed
    )
    encode = pair(VOCABULARY)[1].encode
    encoded = Counter(
        (row.doc_id, row.n_tokens, *row.token_ids) for row in result.collect()
    )
    assert encoded == Counter(
        (row["doc_id"], len(ids := encode(row["text"]).ids), *ids) for row in mixed
    )


def test_encode_stage_outputs_hash_of_decoded_text(spark):
    texts = [None, "", "É é 😀", " ".join(generate_words(random.Random(18), 5000))]
    reference = pair(VOCABULARY)[1]

    result = corpus_pipeline.encode_tokens(
        spark, documents(spark, enumerate(texts), "decoded"), ""
    )

    decoded = [
        reference.decode(reference.encode(text or "").ids, False) for text in texts
    ]
    assert collect_by_key(result, "doc_id", "decoded_sha256", "decoded") == {
        n: (hashlib.sha256(text.encode()).hexdigest(), "extra")
        for n, text in enumerate(decoded)
    }


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    corpus = write_corpus(tmp_path, [{"doc_id": 1, "text": ""}], [])
    output = str(tmp_path / "out")
    started = []

    def make_append_stage(letter: str):
        def stage(spark, docs, corpus_dir):
            started.append(letter)
            suffix = (
                raise_error("stopped").cast("string")
                if len(started) == 2
                else lit(letter)
            )
            return docs.withColumn("text", concat("text", suffix))

        return letter, stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_append_stage, "abc")))
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, corpus, output)

    assert [
        row.text for row in corpus_pipeline.run(spark, corpus, output).collect()
    ] == ["abc"]
    assert started == ["a", "b", "b", "c"]
    with pytest.raises(ValueError, match="holds the stages"):
        corpus_pipeline.run(spark, str(tmp_path / "other"), output)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
