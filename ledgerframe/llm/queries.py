"""Predefined corpus queries, each applying one operator to a full table in a database directory.

Long outputs are reported as digests so that runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    expr,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from ledgerframe.llm import (
    bpe,
    mixing,
    neighbours,
    pii,
    simhash,
    substrings,
    toxicity,
    url_filter,
)
from ledgerframe.llm.url_filter import ALLOW, BLOCK, Rule
from ledgerframe.sources.database import Database

VOCABULARY = "word_bpe_49k.json"
SOURCE_WEIGHTS = mixing.repeating_weights((5, 2, 1))
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
SPAM_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to its path template.

    Templates are trained on pages labelled bad by their rule or by ``SPAM_WORDS`` in the URL.
    """
    host_path = lower(concat(url_filter.url_host("url"), url_filter.url_path("url")))
    is_bad = when(
        host_path.rlike(rf"(?<!\p{{L}})({'|'.join(SPAM_WORDS)})(?!\p{{L}})"), True
    )
    classified_df = url_filter.classify_urls(
        Database(spark, data_dir)["pages"], URL_RULES, is_bad
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "template", "bad_share"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each id divisible by 20."""
    embeddings_df = Database(spark, data_dir)["embeddings"]
    queries_df = embeddings_df.where(col("vec_id") % 20 == 0)
    return neighbours.nearest_neighbours(
        neighbours.build_index(embeddings_df), queries_df, k=20
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = bpe.BpeTokenizer.from_file(VOCABULARY)
    return bpe.encode_and_decode(
        Database(spark, data_dir)["documents"], tokenizer
    ).select(
        "doc_id",
        expr("length(token_bytes) div 4").alias("n_tokens"),
        sha2("token_bytes", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's word counts and retained-text digest."""
    docs_df = Database(spark, data_dir)["documents"].select("doc_id", "text")
    return substrings.remove_repeated_passages(docs_df).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        items = transform(
            spans, lambda span: concat_ws(":", *(span[name] for name in fields))
        )
        return array_join(items, ",")

    return pii.find_personal_data(Database(spark, data_dir)["documents"]).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        sha2(serialize_spans(filter_spans(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a mix the size of the corpus."""
    plan_df = mixing.plan_mix(
        Database(spark, data_dir)["documents"], SOURCE_WEIGHTS, max_epochs=3
    )
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and probability."""
    tables = Database(spark, data_dir)
    return classify_toxicity(tables["documents"], tables["labels"]).select(
        "doc_id", "is_toxic", col("probabilities.toxic").alias("toxic_probability")
    )


def classify_toxicity(docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Fit a classifier chain (low quality, then toxicity) on the labels and score ``docs_df``."""
    targets_df = labels_df.select(
        "doc_id", (col("quality") == 0).alias("low_quality"), "toxic"
    )
    chain = toxicity.fit_chain(docs_df, targets_df, ["low_quality", "toxic"])
    return toxicity.score_toxicity(docs_df, chain, reject=["toxic"])


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    return simhash.near_duplicate_classes(
        Database(spark, data_dir)["documents"]
    ).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
