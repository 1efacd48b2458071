"""Tests for merge updates and the row matching, repetition and numbering helpers."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from ledgerframe.operators.keyed import flag_matches, add_row_numbers, repeat_rows
from ledgerframe.operators.merge import AmbiguousMergeError, merge_update
from ledgerframe.sources.database import create_literal_table
from tests.support import collect_multiset, collect_by_key, settings


def test_merge_uses_pre_update_values_and_never_matches_null_keys(spark):
    target_rows = [
        (1, 1, 5, 6),
        (1, 1, 5, 6),
        (1, 2, 5, 6),
        (2, 1, 5, 6),
        (None, 1, 5, 6),
    ]
    target_df = create_literal_table(spark, target_rows, "k int, j int, a int, b int")
    source_rows = [
        (1, 1, 10),
        (1, 2, None),
        (None, 1, 10),
        (None, 1, 20),
        (9, 9, 1),
        (9, 9, 2),
    ]
    source_df = create_literal_table(spark, source_rows, "k int, j int, a int")
    assignments = {"a": col("target.b") + col("source.a"), "b": col("target.a")}

    merged_df = merge_update(
        target_df,
        source_df,
        ["k", "j"],
        assignments,
        col("source.a") > 0,
        flag="updated",
    )

    assert collect_multiset(merged_df) == {
        (1, 1, 16, 5, True): 2,
        (1, 2, 5, 6, False): 1,
        (2, 1, 5, 6, False): 1,
        (None, 1, 5, 6, False): 1,
    }


def test_merge_raises_when_multiple_source_rows_match_one_target_row(spark):
    target_df = create_literal_table(spark, [(1, 0)], "k int, a int")
    source_df = create_literal_table(spark, [(1, 1), (1, 1)], "k int, a int")

    with pytest.raises(AmbiguousMergeError, match="'k': 1"):
        merge_update(target_df, source_df, ["k"], {"a": col("source.a")})


def test_flag_matches_does_not_fan_out_on_duplicate_or_null_keys(spark):
    df = create_literal_table(
        spark, [("a", 1), ("b", None), ("c", 2)], "name string, k int"
    )
    keys_df = create_literal_table(spark, [(1,), (1,), (None,)], "k int")

    assert collect_multiset(flag_matches(df, keys_df, "hit")) == Counter(
        [("a", 1, True), ("b", None, False), ("c", 2, False)]
    )


def test_repeat_rows_distributes_large_repeat_count_across_partitions(spark):
    df = create_literal_table(
        spark, [(1, 0), (2, 1), (3, 1_000_001)], "k int, times bigint"
    )

    repeated_df = repeat_rows(df, col("times"), "k").withColumn(
        "task", spark_partition_id()
    )

    assert collect_by_key(repeated_df.groupBy("k").count(), "k", "count") == {
        2: 1,
        3: 1_000_001,
    }
    assert repeated_df.where("k = 3").select("task").distinct().count() > 3


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(0, 3000, 3).repartition(5)

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        row_numbers = collect_by_key(
            add_row_numbers(df, ["id"], "place"), "id", "place"
        )

    assert row_numbers == {3 * i: i + 1 for i in range(1000)}
