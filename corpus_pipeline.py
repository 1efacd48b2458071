"""Pipeline that cleans, mixes and tokenizes raw documents into a training corpus.

Each stage reads the previous stage's output. Results are checkpointed to Parquet, so losing an
executor recomputes at most part of one stage, and an interrupted run resumes after its last
completed stage. All stages except the last preserve their input columns. See the operators'
docstrings for how nulls, duplicate rows and empty tables are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, struct

from ledgerframe.llm import bpe, mixing, pii, queries, simhash
from ledgerframe.sources.database import Database
from ledgerframe.sources.scratch import new_scratch_path
from ledgerframe.sources.store import TableStore


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labels in ``sf_dir``."""
    classified = queries.classify_toxicity(
        _pack_rows(docs), Database(spark, sf_dir)["labels"]
    )
    return classified.where("NOT is_toxic").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII in every document with placeholders."""
    return _refresh_char_counts(pii.redact_personal_data(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight to the same word count, using each document up to three times."""
    plan = mixing.plan_mix(
        _pack_rows(docs, "source"), queries.SOURCE_WEIGHTS, max_epochs=3
    )
    mixed = mixing.apply_mix(plan).withColumn(
        "row", col("row").withField("text", col("text"))
    )
    return _refresh_char_counts(mixed.select("row.*"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a SHA-256 hash of the decoded text."""
    tokenizer = bpe.BpeTokenizer.from_file(queries.VOCABULARY)
    encoded = bpe.encode_texts(docs, tokenizer).drop("text")
    return encoded.withColumns(
        {
            "n_tokens": size("token_ids").cast("long"),
            "decoded_sha256": sha2(bpe.decoded_text("token_ids", tokenizer), 256),
        }
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each result is published under its stage name in ``output``, which defaults to a new
    subdirectory of the shared checkpoint directory. Stages already published there are skipped,
    so use a new ``output`` when the documents change.

    Raises:
        ValueError: if ``output`` contains results from a different input directory.
    """
    store = TableStore(spark, output or new_scratch_path(spark, "corpus"))
    corpus = sf_dir.rstrip("/")
    if store.progress.get("corpus", corpus) != corpus:
        raise ValueError(f"{output} holds the stages of {store.progress['corpus']}")
    docs = Database(spark, sf_dir)["documents"]
    for name, stage in STAGES:
        if name not in store:
            store.publish({name: stage(spark, docs, sf_dir)}, corpus=corpus)
        docs = store[name]
    return docs


def _pack_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select an operator's inputs, nesting the full row in ``row`` to avoid name collisions."""
    return docs.select("doc_id", "text", *extra_cols, struct("*").alias("row"))


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))
