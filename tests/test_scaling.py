"""Tests for physical plan properties that matter only on large or skewed tables."""

from __future__ import annotations

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id

from ledgerframe.operators.cascade import descent, previews
from ledgerframe.operators.cascade.cascades import cascade_purge
from ledgerframe.operators.cascade.marking import (
    delete_unaudited_children,
    mark_deleted,
)
from ledgerframe.operators.catalog.schema import ForeignKey, Key
from ledgerframe.operators.graph import (
    LABEL,
    SHORTEST_PATH,
    EdgeTable,
    propagate_labels,
    target,
)
from ledgerframe.operators.loans import yields
from ledgerframe.operators.shares.allocation import allocate_expenses
from ledgerframe.operators.shares.repair import rebalance_shares
from ledgerframe.operators.undo import find_undo_pairs
from ledgerframe.plans import cascades, integrity, loans, shares
from ledgerframe.sources.scratch import StagingArea, materialize
from tests.support import AUDIT, collect_multiset, settings

# Disable broadcast joins and lower the thresholds so a few thousand rows trigger skew handling.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
SHARE_ROW_COUNT = 60_000
_AUDIT_VALUES = ("'tester' AS deleted_by", "CAST(NULL AS timestamp_ntz) AS deleted_at")


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def first_yield_pass(spark, database_dir) -> DataFrame:
    """Return the DataFrame for the yield query's first eager pass over all instalments."""
    with mock.patch.object(yields, "materialize", wraps=yields.materialize) as spy:
        loans.effective_annual_yield(spark, database_dir)
    materialized_dfs = [call.args[0] for call in spy.call_args_list]
    return next(df for df in materialized_dfs if "settled" in df.columns).select("*")


@pytest.mark.parametrize(
    "query",
    [
        loans.french_schedule,
        loans.german_schedule,
        loans.variable_rate_schedule,
        loans.rolled_forward_schedule,
        loans.compare_plan_types,
        loans.reconcile_schedules,
        first_yield_pass,
    ],
)
def test_loans_are_repartitioned_first_and_instalments_are_never_shuffled(
    spark, sample, query
):
    plan = get_executed_plan(query(spark, sample))

    after_expansion, _, before_expansion = plan.partition("Generate")
    assert "Exchange" not in after_expansion
    assert "REPARTITION_BY_NUM" in before_expansion
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        residuals_plan = get_executed_plan(shares.share_residuals(spark, sample))
        soft_delete_plan = get_executed_plan(cascades.mark_deleted(spark, sample))

    assert (
        "ReadSchema: struct<expense_id:bigint,share_pct:decimal(18,4)>"
        in residuals_plan
    )
    assert (
        "EqualTo(request_type,DELETE)" in soft_delete_plan
        and "blurb" not in soft_delete_plan
    )


def test_all_foreign_keys_are_checked_in_one_shuffle_and_one_scan_per_table(
    spark, sample
):
    plan = get_executed_plan(integrity.fk_violations(spark, sample))

    assert (plan.count("Exchange hashpartitioning"), plan.count("FileScan")) == (1, 7)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return tables where a third of all shares belong to expense 1, which is not deleted."""
    expenses_df = spark.range(0, 5000, 1, 4).selectExpr(
        "id AS expense_id",
        "10.00 AS amount",
        "int(id % 100 = 0) AS deleted",
        *_AUDIT_VALUES,
    )
    shares_df = spark.range(0, SHARE_ROW_COUNT, 1, 16).selectExpr(
        "if(id % 3 = 0, 1, id % 5000) AS expense_id",
        "xxhash64(id) AS asset_id",
        "1.5 AS share_pct",
    )
    return {"expenses": expenses_df, "shares": shares_df}


def purge_shares(tables):
    fk = ForeignKey(
        "fk", "shares", ("expense_id",), Key("pk", "expenses", ("expense_id",))
    )
    purge = cascade_purge(tables, [fk], "expenses", col("expense_id") == 7, AUDIT)
    return purge.changed_tables()["shares"]


def drop_shares(tables):
    return delete_unaudited_children(
        tables["shares"], tables["expenses"], ["expense_id"], AUDIT
    )


def mark_shares(tables):
    audited_df = tables["shares"].selectExpr("*", "0 AS deleted", *_AUDIT_VALUES)
    return mark_deleted(audited_df, tables["expenses"].select("expense_id"), AUDIT)


def allocate(tables):
    return allocate_expenses(tables["expenses"], tables["shares"])


@pytest.mark.parametrize(
    "operation", [purge_shares, drop_shares, mark_shares, allocate]
)
def test_hot_key_joins_use_skew_handling_without_broadcast(spark, skewed, operation):
    with settings(spark, LARGE_SCALE_SETTINGS):
        result_df = operation(skewed).withColumn("task", spark_partition_id())
        rows_per_task = (
            result_df.toArrow()["task"].value_counts().field("counts").to_pylist()
        )
        final_plan = get_executed_plan(result_df).partition("== Initial Plan ==")[0]

    assert max(rows_per_task) < SHARE_ROW_COUNT / 5
    assert (
        final_plan.count("SortMergeJoin")
        == final_plan.count("SortMergeJoin(skew=true)")
        > 0
    )
    assert "Broadcast" not in final_plan


def test_null_foreign_keys_are_spread_across_partitions_without_aqe(spark, skewed):
    nullable_fk_df = skewed["shares"].selectExpr(
        "asset_id", "nullif(expense_id, 1) AS expense_id"
    )

    with settings(
        spark, LARGE_SCALE_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    ):
        remaining_df = purge_shares(skewed | {"shares": nullable_fk_df})
        rows_per_task = remaining_df.groupBy(spark_partition_id()).count().collect()

    assert max(row["count"] for row in rows_per_task) < SHARE_ROW_COUNT / 5
    assert remaining_df.where("expense_id IS NULL").count() >= SHARE_ROW_COUNT / 3


def test_label_propagation_is_correct_when_labels_exceed_broadcast_threshold(spark):
    # A large fan-out on the first hop, then a single chain that cycles back to the seed.
    edges_df = spark.range(1, 1004).selectExpr(
        "if(id > 1000, id - 1, 0) AS n", f"id % 1003 AS {target('n')}"
    )
    seeds_df = spark.range(1).selectExpr("id AS n", f"0 AS {LABEL}")

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        labels = propagate_labels(edges_df, seeds_df, ["n"], SHORTEST_PATH)

    assert collect_multiset(labels.frame, LABEL) == {
        (0,): 1,
        (1,): 1000,
        (2,): 1,
        (3,): 1,
    }


def test_large_frontier_join_avoids_shuffling_edges_and_splits_high_degree_node(spark):
    edges_df = spark.range(SHARE_ROW_COUNT).selectExpr(
        "if(id % 3 = 0, 1, id) AS n", f"id AS {target('n')}"
    )

    with settings(spark, LARGE_SCALE_SETTINGS), StagingArea(spark) as staging:
        frontier = materialize(
            spark.range(SHARE_ROW_COUNT).selectExpr("id AS n", f"0 AS {LABEL}")
        )
        outgoing_df = EdgeTable(edges_df, ["n"], staging).leaving(frontier)
        result_df = outgoing_df.withColumn("task", spark_partition_id())
        rows_per_task = (
            result_df.toArrow()["task"].value_counts().field("counts").to_pylist()
        )
        plan_above_edge_scan = get_executed_plan(result_df).partition(
            "InMemoryTableScan"
        )[0]

    assert (
        "SortMergeJoin" in plan_above_edge_scan
        and "Exchange" not in plan_above_edge_scan
    )
    assert (
        sum(rows_per_task) == SHARE_ROW_COUNT
        and max(rows_per_task) < SHARE_ROW_COUNT / 3
    )


def test_undo_pairs_for_a_hot_key_are_spread_across_tasks(spark):
    requests_df = spark.range(2000).selectExpr(
        "id AS request_id", "7 AS asset_no", "'NO' AS physical"
    )
    deletes_df, restores_df = (
        requests_df.withColumn("micros", lit(micros)) for micros in (5, 6)
    )

    partition_counts = (
        find_undo_pairs(deletes_df, restores_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )

    rows_per_task = [row["count"] for row in partition_counts]
    assert sum(rows_per_task) == 2000**2 and max(rows_per_task) < 2000**2 / 4


def test_delete_impact_does_not_duplicate_share_rows_for_overlapping_seeds(
    spark, skewed, monkeypatch
):
    expense_key = Key("pk", "expenses", ("expense_id",))
    share_key = Key("uk", "shares", ("asset_id",))
    foreign_keys = [
        ForeignKey("corrects_fk", "expenses", ("corrects",), expense_key),
        ForeignKey("share_fk", "shares", ("expense_id",), expense_key),
        ForeignKey("bill_fk", "bills", ("asset_id",), share_key),
    ]
    expense_chain_df = spark.range(1, 5).selectExpr(
        "id AS expense_id", "id + 1 AS corrects"
    )
    bills_df = spark.range(1).selectExpr("xxhash64(id) AS asset_id")
    materialized = []

    def materialize_and_record(df):
        materialized.append(materialize(df))
        return materialized[-1]

    monkeypatch.setattr(descent, "materialize", materialize_and_record)
    tables = skewed | {"expenses": expense_chain_df, "bills": bills_df}
    with mock.patch.object(previews, "materialize", wraps=materialize) as spy:
        impact = previews.compute_delete_impact(
            tables, foreign_keys, "expenses", lit(True)
        ).collect()

    # Shares are pre-aggregated to one count per expense before the join with the seeds.
    assert max(call.args[0].count() for call in spy.call_args_list) == 5000
    counts = {row[:2]: row.row_count for row in impact}
    assert all(
        counts[seed, "shares"] > SHARE_ROW_COUNT / 3 and counts[seed, "bills"]
        for seed in (1, 4)
    )
    assert max(result.rows for result in materialized) < 10


def test_rebalance_shares_joins_on_key_columns_only(spark, skewed):
    with settings(spark, LARGE_SCALE_SETTINGS):
        plan = get_executed_plan(
            rebalance_shares(skewed["shares"].withColumn("row_version", lit(0)))
        )

    join_keys = re.search(r"SortMergeJoin \[(.*?)\]", plan)
    assert "asset_id" in join_keys[1] and "share_pct" not in join_keys[1]
