"""Tests for publishing tables and staging intermediate data in the checkpoint directory."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, raise_error, repeat, struct

from ledgerframe.sources.database import create_literal_table
from ledgerframe.sources.scratch import StagingArea, get_checkpoint_root, materialize
from ledgerframe.sources.store import (
    SINGLE_PARTITION,
    Append,
    KeyRangePartitioner,
    TableStore,
    Upsert,
)
from tests.support import collect_multiset, loan, settings, write_database


def make_key_value_df(spark, *rows):
    return create_literal_table(spark, rows, "k int, v string")


def test_store_overlays_source_and_reopens_from_path_only(spark, tmp_path):
    source = write_database(tmp_path / "in", loans=[loan(1), loan(2)])
    store = TableStore(spark, str(tmp_path / "out"), source)

    store.publish({"loans": store["loans"].where("loan_id = 2")}, step="one")

    reopened = TableStore(spark, store.path)
    assert collect_multiset(reopened["loans"], "loan_id") == Counter([(2,)])
    assert (reopened.progress, reopened.published) == ({"step": "one"}, ["loans"])
    assert "holidays" in reopened and "nothing" not in reopened
    assert spark.read.parquet(f"{source}/loans.parquet").count() == 2


def test_publish_is_atomic_on_write_failure(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.publish({"a": make_key_value_df(spark, (1, "old"))}, step=1)
    failing_df = spark.range(1).select(raise_error("disk full").cast("int").alias("k"))

    with pytest.raises(SparkRuntimeException, match="disk full"):
        store.publish(
            {"a": make_key_value_df(spark, (1, "new")), "b": failing_df}, step=2
        )

    for reader in (store, TableStore(spark, str(tmp_path))):
        assert (collect_multiset(reader["a"]), list(reader), reader.progress) == (
            {(1, "old"): 1},
            ["a"],
            {"step": 1},
        )


def test_publish_rejects_stale_writer(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    stale_writer = TableStore(spark, str(tmp_path))
    first_writer.publish({}, writer="first")

    with pytest.raises(FileExistsError):
        stale_writer.publish({}, writer="second")


@pytest.mark.parametrize(
    "ranges", [SINGLE_PARTITION, KeyRangePartitioner("k", width=2)]
)
def test_partition_directories_match_table_after_each_append_and_upsert(
    spark, tmp_path, ranges
):
    def make_upsert(keys, *rows):
        return Upsert(
            make_key_value_df(spark, *rows),
            create_literal_table(spark, zip(keys), "k int"),
            ranges,
        )

    store = TableStore(spark, str(tmp_path), {"t": make_key_value_df(spark, (1, "a"))})
    steps = [
        (Append(make_key_value_df(spark, (1, "b")), ranges), "1a 1b"),
        (Append(make_key_value_df(spark, (2, "a"), (3, "a")), ranges), "1a 1b 2a 3a"),
        (make_upsert([1, 2, 4, 4], (1, "c"), (4, "a"), (4, "b")), "1c 3a 4a 4b"),
        (make_upsert([2, 4], (2, "d")), "1c 2d 3a"),
        (make_upsert([1, 2, 3]), ""),
        (Append(make_key_value_df(spark, (-7, "e")), ranges), "-7e"),
    ]

    for change, expected in steps:
        store.publish({"t": change})
        parquet_df = spark.read.parquet(*store.folders("t").values())
        assert " ".join(f"{k}{v}" for k, v in sorted(parquet_df.collect())) == expected
        lookup_keys_df = make_key_value_df(spark, (2, None), (4, None)).select("k")
        assert collect_multiset(store.lookup("t", lookup_keys_df)) == collect_multiset(
            store["t"].where("k IN (2, 4)")
        )


def test_single_key_lookup_and_upsert_access_only_matching_partition(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    partitioner = KeyRangePartitioner("k", width=10, count=4)
    store.publish(
        {
            "t": Append(
                make_key_value_df(spark, *((k, "a") for k in range(50)), (None, "a")),
                partitioner,
            )
        }
    )
    original_dirs = store.folders("t")
    update_df = make_key_value_df(spark, (25, "b"))

    matched_df = store.lookup("t", update_df.select("k"))
    store.publish({"t": Upsert(update_df, update_df.select("k"), partitioner)})

    assert [original_dirs["2"] in path for path in matched_df.inputFiles()] == [True]
    assert [store.folders("t")[label] == original_dirs[label] for label in "0123"] == [
        1,
        1,
        0,
        1,
    ]
    assert collect_multiset(spark.read.parquet(store.path_of("t")), "v") == {
        ("a",): 50,
        ("b",): 1,
    }


def test_repeated_appends_keep_one_directory_per_partition(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))

    for key in range(8):
        store.publish(
            {
                "t": Append(
                    make_key_value_df(spark, (key, "a")),
                    KeyRangePartitioner("k", width=4),
                )
            }
        )

    assert sorted(row.k for row in store["t"].collect()) == list(range(8))
    assert len({Path(path).parent for path in store["t"].inputFiles()}) == 2


def test_broadcast_eligibility_depends_on_measured_byte_size(spark):
    narrow_df = spark.range(100)
    wide_df = narrow_df.select(
        struct(repeat(lit("x"), 1000).alias("text")).alias("nested")
    )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50000"}):
        materialized = [
            materialize(df) for df in (narrow_df, wide_df, narrow_df.limit(0))
        ]
        assert [(m.rows, m.is_small) for m in materialized] == [
            (100, True),
            (100, False),
            (0, True),
        ]


def test_staging_area_deletes_staged_files_and_preserves_checkpoints(spark):
    with StagingArea(spark) as staging:
        staged_df = staging.keep(spark.range(3))
        staged_file = Path(urlparse(staged_df.inputFiles()[0]).path)
        checkpointed_df = materialize(staged_df).frame
        assert staged_file.is_relative_to(urlparse(get_checkpoint_root(spark)).path)

    assert not staged_file.exists()
    assert checkpointed_df.count() == 3


def test_cluster_requires_shared_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))
