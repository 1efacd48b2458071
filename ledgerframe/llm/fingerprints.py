"""Document fingerprints for edit distance: embedding, bit-sampling LSH and verification.

The embedding is defined in :mod:`ledgerframe.llm.edit_embedding`. All functions here treat null
text as an empty string and process the full text without truncation.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, md5, posexplode, xxhash64

from ledgerframe.llm.batches import BATCH_BYTES, apply_batched, chunks, strings
from ledgerframe.llm.components import connected_components
from ledgerframe.llm.edit_embedding import EditEmbedding, edit_distance, to_hex
from ledgerframe.llm.piece_bands import piece_bands
from ledgerframe.llm.text import whole_text
from ledgerframe.operators.keyed import repartition_by_key, summarize
from ledgerframe.sources.scratch import SizedCheckpoint, StagingArea, materialize

# Almost all near-duplicates that retain most of their word 5-grams fall within this edit ratio.
MAX_EDIT_RATIO = 0.2

# A random-walk step costs about the same for one text as for hundreds, so avoid splitting batches.
_SLICE_BYTES = 2 * BATCH_BYTES
_COMPARISON_SCHEMA = (
    "array<struct<fingerprint:string,likeness:double,shared_bands:int,distance:int>>"
)


def fingerprint(text: Column | str, embedding: EditEmbedding | None = None) -> Column:
    """Return a struct of the text's hexadecimal ``fingerprint`` and its LSH keys (``bands``)."""
    embedding = embedding or EditEmbedding()

    def fingerprint_batch(texts: pa.Array) -> list[tuple]:
        sketches = embedding.sketch(strings(texts))
        return list(zip(to_hex(sketches), embedding.band_keys(sketches)))

    return_type = "fingerprint string, bands array<long>"
    return apply_batched(fingerprint_batch, whole_text(text), return_type, _SLICE_BYTES)


def compare_texts(
    texts: Sequence[Column | str],
    embedding: EditEmbedding | None = None,
    max_edit_share: float = MAX_EDIT_RATIO,
) -> Column:
    """Compare each of a row's ``texts`` with the first and return an array of one struct per text.

    Each struct holds the ``fingerprint``, the ``likeness`` (fraction of matching samples, 0 to 1)
    and the number of ``shared_bands``. Every text is verified, whether or not it shares a band:
    ``distance`` is the exact edit distance, or null if that exceeds ``max_edit_share`` times the
    length of the longer text.
    """
    embedding, texts_per_row = embedding or EditEmbedding(), len(texts)

    def compare_batch(rows: pa.ListArray) -> list[list[tuple]]:
        encoded = rows.flatten().dictionary_encode()
        unique_texts = strings(encoded.dictionary)
        sketches = embedding.sketch(unique_texts)
        fingerprints = to_hex(sketches)
        bands = embedding.band_keys(sketches)

        def compare_pair(first: int, other: int) -> tuple:
            shared_bands = int(np.count_nonzero(bands[first] == bands[other]))
            similarity = (
                np.count_nonzero(sketches[first] == sketches[other]) / sketches.shape[1]
            )
            distance = _distance_within_threshold(
                unique_texts[first], unique_texts[other], max_edit_share
            )
            return fingerprints[other], similarity, shared_bands, distance

        text_indices = encoded.indices.to_numpy().reshape(-1, texts_per_row).tolist()
        return [[compare_pair(row[0], other) for other in row] for row in text_indices]

    return apply_batched(
        compare_batch, array(*map(whole_text, texts)), _COMPARISON_SCHEMA, _SLICE_BYTES
    )


def edit_distance_classes(
    docs: DataFrame,
    embedding: EditEmbedding | None = None,
    max_edit_share: float = MAX_EDIT_RATIO,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the minimum id in its near-duplicate cluster.

    Two texts match if they share an embedding or shingle band and their edit distance is at most
    ``max_edit_share`` times the longer length. Clusters are the connected components of the
    matches. Identical texts are embedded once and always share a cluster. Rows with null ids are
    included, duplicate rows are preserved, and other columns are ignored.

    No candidate is skipped: each text is verified against every text in another cluster that
    shares a band with it. This is quadratic for a large group of similar texts that do not match.
    """
    keyed_df = docs.select(
        "doc_id",
        whole_text("text").alias("text"),
        md5(whole_text("text")).alias("node"),
    )
    with StagingArea(docs.sparkSession) as staging:
        texts_df = staging.keep(keyed_df.drop("doc_id").dropDuplicates(["node"]))
        bands_df = texts_df.select(
            "node", _all_band_keys(embedding or EditEmbedding()).alias("bands")
        )
        buckets_df = bands_df.select("node", posexplode("bands").alias("band", "bits"))
        members_df = staging.keep(
            buckets_df.select("node", xxhash64("band", "bits").alias("bucket"))
        )
        components = _verified_components(members_df, texts_df, max_edit_share)
    joined_df = keyed_df.join(components.for_join(), "node", "left")
    doc_roots_df = materialize(
        joined_df.selectExpr("doc_id", "coalesce(root, node) AS root")
    ).frame
    class_ids_df = summarize(doc_roots_df, ["root"], F.min("doc_id").alias("class_id"))
    return doc_roots_df.join(class_ids_df, "root").select("doc_id", "class_id")


def _all_band_keys(embedding: EditEmbedding) -> Column:
    """Return the embedding band keys of ``text``, followed by its shingle band keys."""

    def compute_band_keys(batch: pa.Array) -> list[np.ndarray]:
        texts = strings(batch)
        embedding_keys = embedding.band_keys(embedding.sketch(texts))
        return [
            np.append(keys, piece_bands(text))
            for keys, text in zip(embedding_keys, texts)
        ]

    return apply_batched(compute_band_keys, col("text"), "array<long>", _SLICE_BYTES)


def _distance_within_threshold(
    left: str, right: str, max_edit_share: float
) -> int | None:
    return edit_distance(left, right, int(max_edit_share * max(len(left), len(right))))


def _verified_components(
    members_df: DataFrame, texts_df: DataFrame, max_edit_share: float
) -> SizedCheckpoint:
    """Find the connected components of verified same-bucket pairs without enumerating all pairs.

    Each iteration removes some pivots from every bucket and verifies them against the members not
    yet in their component. A bucket is resolved once all its members are in one component, which
    happens early for large duplicate groups. The pivot count grows to keep iterations few.
    """
    components = materialize(members_df.selectExpr("node", "node AS root").limit(0))
    pivots_per_bucket = 1
    while True:
        member_roots_df = members_df.join(
            components.for_join(), "node", "left"
        ).selectExpr("bucket", "node", "coalesce(root, node) AS root")
        agg_exprs = expr("min(root) <> max(root) AS is_open"), count("*").alias("size")
        open_buckets_df = summarize(member_roots_df, ["bucket"], *agg_exprs).where(
            "is_open"
        )
        is_pivot = expr(
            f"pmod(xxhash64(node, {pivots_per_bucket}), size) < {pivots_per_bucket}"
        )
        unresolved = materialize(
            member_roots_df.join(open_buckets_df, "bucket").withColumn(
                "pivot", is_pivot
            )
        )
        if not unresolved.rows:
            return components
        pivots_df = unresolved.frame.where("pivot").selectExpr(
            "bucket", "node AS other", "root AS own"
        )
        pairs_df = unresolved.frame.join(pivots_df, "bucket").where("root <> own")
        pairs_df = pairs_df.selectExpr(
            "least(node, other) AS node", "greatest(node, other) AS other"
        )
        edges_df = _filter_similar_pairs(pairs_df.distinct(), texts_df, max_edit_share)
        components = connected_components(components.frame.union(edges_df))
        members_df = unresolved.frame.where("NOT pivot").select("node", "bucket")
        pivots_per_bucket *= 8


def _filter_similar_pairs(
    pairs_df: DataFrame, texts_df: DataFrame, max_edit_share: float
) -> DataFrame:
    def verify_pairs(batch: pa.ListArray) -> list[bool]:
        text_pairs = chunks(strings(batch.flatten()), 2)
        return [
            _distance_within_threshold(left, right, max_edit_share) is not None
            for left, right in text_pairs
        ]

    other_texts_df = texts_df.selectExpr("node AS other", "text AS other_text")
    joined_df = repartition_by_key(
        pairs_df.join(texts_df, "node").join(other_texts_df, "other"), "node", "other"
    )
    checked_df = joined_df.withColumn(
        "is_close", apply_batched(verify_pairs, array("text", "other_text"), "boolean")
    )
    return checked_df.where("is_close").select("node", "other")
