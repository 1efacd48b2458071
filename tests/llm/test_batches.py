"""Tests for the input batches passed to the operators' Python UDFs."""

from __future__ import annotations

from pyspark.sql.functions import col, lpad

from ledgerframe.llm.batches import BATCH_BYTES, apply_batched, strings


def test_batches_respect_byte_limit(spark):
    texts = spark.range(0, 400, 1, 1).select(
        lpad(col("id"), 100_000, "x").alias("text")
    )

    sizes = apply_batched(
        lambda batch: [batch.nbytes] * len(batch), texts.text, "long", 1 << 30
    )

    assert max(row[0] for row in texts.select(sizes).collect()) < 1.05 * BATCH_BYTES


def test_invalid_utf8_bytes_are_replaced(spark):
    # The text is corrupted on purpose.
    texts = spark.range(1).selectExpr("concat(id, string(x'ff')) AS text")

    assert texts.select(apply_batched(strings, texts.text, "string")).first()[0] == "0�"
