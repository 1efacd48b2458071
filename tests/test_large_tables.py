"""Tests for large-table code paths, triggered with low thresholds and synthetic data."""

from __future__ import annotations

import math
from collections import Counter
from contextlib import contextmanager
from types import SimpleNamespace
from unittest import mock
from uuid import uuid4

import pytest
from pyspark.sql.functions import col, expr
from ledgerframe.jobs.loans import LOAN_BOOK, PLAN, refresh_plans
from ledgerframe.jobs.shares import purge_and_rebalance
from ledgerframe.operators import slices
from ledgerframe.operators.cascade.cascades import cascade_purge, flag_purged
from ledgerframe.operators.cascade.report import count_children_of_purged_rows
from ledgerframe.operators.catalog.schema import Check, ForeignKey, Key, Schema
from ledgerframe.operators.hierarchy import resolve_hierarchy
from ledgerframe.operators.integrity.quarantine import assign_quarantine_rounds
from ledgerframe.operators.loans.schedules import build_repayment_schedule
from ledgerframe.operators.shares import allocation
from ledgerframe.operators.shares.repair import rebalance_shares
from ledgerframe.sources.scratch import StagingArea, materialize
from ledgerframe.sources.sieve import BloomFilter
from ledgerframe.sources.store import TableStore
from tests.small_estate import OWNER, write_estate_database
from tests.support import (
    AUDIT,
    collect_multiset,
    loan,
    make_intake_message,
    settings,
    write_database,
)

EXPENSE_KEY = Key("pk", "expenses", ("expense_id",))
SHARE_FOREIGN_KEY = ForeignKey("fk", "shares", ("expense_id",), EXPENSE_KEY)
SHARE_ROW_COUNT = 12_000
ASSET_ROW_COUNT = 3_000
# The threshold is too low to broadcast 100 keys, but high enough for their Bloom filter.
SMALL_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "1k"}


@pytest.fixture(scope="module")
def tables(spark):
    """Return skewed test tables in which a third of all shares belong to expense 1."""
    expenses_df = spark.range(0, 2000, 1, 2).selectExpr(
        "id AS expense_id",
        "10.00 AS amount",
        "0 AS deleted",
        "string(NULL) AS deleted_by",
        "CAST(NULL AS timestamp_ntz) AS deleted_at",
    )
    shares_df = spark.range(0, SHARE_ROW_COUNT, 1, 8).selectExpr(
        "if(id % 3 = 0, 1, id % 2000) AS expense_id",
        "id AS asset_id",
        "if(id % 50 = 2, 2.5, 25.0) AS share_pct",
        "0 AS row_version",
    )
    return {"expenses": expenses_df, "shares": shares_df}


@contextmanager
def shuffles(spark):
    """Run the block with a low broadcast threshold and yield its shuffle metrics.

    The metrics are populated on exit: ``total`` is the number of shuffle records written, and
    ``fullest`` is the maximum number read by a single task.
    """
    sc = spark.sparkContext
    job_tag = uuid4().hex
    metrics = SimpleNamespace(total=0, fullest=0)
    sc.addJobTag(job_tag)
    try:
        with settings(spark, SMALL_BROADCAST_SETTINGS):
            yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Long sessions evict skipped stages from the status store first. They shuffled no rows.
        if sc.statusTracker().getStageInfo(stage_id) is None:
            continue
        stage_data = jvm_sc.statusStore().lastStageAttempt(stage_id)
        metrics.total += stage_data.shuffleWriteRecords()
        if stage_data.shuffleReadRecords() > metrics.fullest:
            tasks = jvm_sc.statusStore().taskList(
                stage_id, stage_data.attemptId(), stage_data.numTasks()
            )
            for task_index in range(tasks.size()):
                read_metrics = (
                    tasks.apply(task_index).taskMetrics().get().shuffleReadMetrics()
                )
                metrics.fullest = max(metrics.fullest, read_metrics.recordsRead())


def test_refresh_shuffles_only_a_fraction_of_instalments(spark, tmp_path):
    source = write_database(
        tmp_path / "in",
        loans=[loan(loan_id, term=120) for loan_id in range(1000)],
        loan_intake=[
            make_intake_message(intake_id, 11 * intake_id) for intake_id in range(100)
        ],
    )
    store = TableStore(spark, str(tmp_path / "out"), source)

    with shuffles(spark) as metrics:
        assert refresh_plans(store).where("rebuilt").count() == 100

    assert metrics.total < 1000 * 120 / 3
    assert collect_multiset(store[PLAN]) == collect_multiset(
        build_repayment_schedule(store[LOAN_BOOK])
    )


@pytest.mark.parametrize("kind", ["bigint", "int"])
def test_bloom_filter_has_no_false_negatives_across_key_types(spark, kind):
    with settings(spark, SMALL_BROADCAST_SETTINGS):
        keys_df = materialize(
            spark.range(200).selectExpr(f"CAST(nullif(id, 0) AS {kind}) AS k")
        )
        df = spark.range(5000).selectExpr("nullif(id, 0) AS k")
        candidate_keys = {
            row.k for row in BloomFilter(keys_df, ["k"], ["k"]).candidates(df).collect()
        }

    assert candidate_keys >= {None, *range(1, 200)}


@contextmanager
def small_tasks(spark):
    """Like :func:`shuffles`, but lower the task size so a few thousand rows count as large."""
    partition_settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    rows_per_task_patch = mock.patch.object(slices, "ROWS_PER_TASK", 500)
    with rows_per_task_patch, settings(spark, partition_settings), shuffles(
        spark
    ) as metrics:
        yield metrics


def test_rebalance_shuffles_only_selected_shares_and_splits_skewed_expense(
    spark, tables
):
    selected_expenses_df = tables["expenses"].where("expense_id % 20 < 3")
    expected = collect_multiset(
        rebalance_shares(tables["shares"], selected_expenses_df)
    )

    with small_tasks(spark) as metrics:
        assert (
            collect_multiset(rebalance_shares(tables["shares"], selected_expenses_df))
            == expected
        )

    assert metrics.total < SHARE_ROW_COUNT and metrics.fullest < SHARE_ROW_COUNT / 6


def purge_every_twentieth_expense(tables):
    seed_df = tables["expenses"].where("expense_id % 20 = 0").select("expense_id")
    return cascade_purge(tables, [SHARE_FOREIGN_KEY], "expenses", seed_df, AUDIT)


def test_cascade_avoids_shuffling_unreachable_rows(spark, tables):
    expected = {
        name: collect_multiset(df.where("expense_id % 20 > 0"))
        for name, df in tables.items()
    }

    with shuffles(spark) as metrics:
        cascade = purge_every_twentieth_expense(tables)
        for purge in (cascade, flag_purged(tables, cascade)):
            assert {
                name: collect_multiset(df)
                for name, df in purge.changed_tables().items()
            } == expected

    assert metrics.total < SHARE_ROW_COUNT / 2


def test_quarantine_deduplicates_across_tasks_and_finds_same_violations(spark, tables):
    shares_df = tables["shares"]
    tables_with_duplicates = {
        "shares": shares_df.union(shares_df.where("asset_id < 100"))
    }
    schema = Schema(checks=[Check("large", "shares", "share_pct > 10")])

    with small_tasks(spark) as metrics, StagingArea(spark) as staging:
        actual = collect_multiset(
            assign_quarantine_rounds(tables_with_duplicates, schema, staging)["shares"],
            "asset_id",
            "round_no",
        )

    assert actual == {
        (n, 1 if n % 50 == 2 else None): 1 for n in range(SHARE_ROW_COUNT)
    }
    assert metrics.fullest < SHARE_ROW_COUNT / 6


def test_quarantine_cascades_when_invalid_rows_exceed_broadcast_threshold(
    spark, tables
):
    check = Check("odd", "expenses", "expense_id % 20 > 0")
    schema = Schema([EXPENSE_KEY], [SHARE_FOREIGN_KEY], [check])
    input_tables = tables | {
        "expenses": tables["expenses"].where("expense_id % 20 <> 2")
    }
    expected_round_expr = "CASE expense_id % 20 WHEN 2 THEN 1 WHEN 0 THEN 2 END"

    with settings(spark, SMALL_BROADCAST_SETTINGS), StagingArea(spark) as staging:
        actual = collect_multiset(
            assign_quarantine_rounds(input_tables, schema, staging)["shares"],
            "asset_id",
            "round_no",
        )

    assert actual == collect_multiset(
        tables["shares"].selectExpr("asset_id", expected_round_expr)
    )


def test_allocation_distributes_skewed_expense_across_tasks(spark, tables):
    expected = collect_multiset(allocation.allocate_expenses(**tables))

    with small_tasks(spark) as metrics:
        assert collect_multiset(allocation.allocate_expenses(**tables)) == expected

    assert metrics.fullest < SHARE_ROW_COUNT / 4


def test_cost_rollup_distributes_skewed_expense_across_tasks(spark, tables):
    assets_df = spark.range(4).selectExpr(
        "id AS asset_id", "if(id > 0, 0L, NULL) AS parent_asset_id"
    )
    shares_df = tables["shares"].withColumn("asset_id", expr("asset_id % 100"))

    def collect_cost_rollup():
        allocated_df = allocation.allocate_expenses(tables["expenses"], shares_df)
        return collect_multiset(allocation.roll_up_asset_costs(assets_df, allocated_df))

    expected = collect_cost_rollup()
    with small_tasks(spark) as metrics:
        assert collect_cost_rollup() == expected

    assert metrics.fullest < SHARE_ROW_COUNT / 4


def test_skewed_key_is_partitioned_evenly_across_tasks(spark):
    df = spark.range(0, SHARE_ROW_COUNT, 1, 8).selectExpr("id", "1 AS key")

    with small_tasks(spark) as metrics:
        assert collect_multiset(
            slices.SkewAwarePartitioning(df, ["key"]).cut(df, "id"), "id", "key"
        ) == collect_multiset(df)

    assert metrics.fullest < 1.5 * 500


def test_allocation_aggregates_many_small_expenses_across_tasks(spark):
    expense_ids_df = spark.range(0, 4000, 1, 4).selectExpr("id AS expense_id")
    expenses_df = expense_ids_df.selectExpr("*", "10.00 AS amount", "0 AS deleted")
    shares_df = expense_ids_df.selectExpr("*", "7 AS asset_id", "90.0 AS share_pct")

    with small_tasks(spark) as metrics:
        actual = collect_multiset(allocation.allocate_expenses(expenses_df, shares_df))

    assert actual == {(expense_id, 7, 90, 10, 1): 1 for expense_id in range(4000)}
    assert metrics.fullest < 1000


def make_wide_asset_hierarchy(spark, root_parent_expr):
    """Build a hierarchy with a third of all assets directly under asset 0, and two levels below."""
    return spark.range(0, ASSET_ROW_COUNT, 1, 4).selectExpr(
        "id AS asset_id",
        f"if(id = 0, {root_parent_expr}, greatest(id - {ASSET_ROW_COUNT // 3}, 0)) AS parent_asset_id",
    )


@pytest.mark.parametrize("above_root", ["NULL", "0"])
def test_cost_rollup_distributes_wide_hierarchy_across_tasks(spark, above_root):
    # A third of the charges go to asset 5, and some to unknown assets.
    charges_df = spark.range(0, 4500, 1, 4).selectExpr(
        "if(id % 3 = 0, 5, id % 4000) AS asset_id",
        "CAST(id / 100 AS decimal(28,2)) AS allocated",
    )
    direct_costs = Counter()
    for asset_id, allocated in charges_df.collect():
        direct_costs[asset_id] += allocated
    sizes = Counter(range(ASSET_ROW_COUNT))
    totals = direct_costs.copy()
    assets_df = make_wide_asset_hierarchy(spark, above_root)
    for asset_id, parent_id in sorted(
        assets_df.where("asset_id > 0").collect(), reverse=True
    ):
        sizes[parent_id] += sizes[asset_id]
        totals[parent_id] += totals[asset_id]

    with small_tasks(spark) as metrics:
        actual = collect_multiset(allocation.roll_up_asset_costs(assets_df, charges_df))

    assert actual == {
        (n, direct_costs[n], sizes[n], totals[n]): 1 for n in range(ASSET_ROW_COUNT)
    }
    assert metrics.fullest < ASSET_ROW_COUNT / 3


@pytest.mark.parametrize(("above_root", "ending"), [("-1", "DANGLING"), ("0", "CYCLE")])
def test_resolve_hierarchy_distributes_traversal_across_tasks(
    spark, above_root, ending
):
    assets_df = make_wide_asset_hierarchy(spark, above_root)

    with small_tasks(spark) as metrics:
        actual = collect_multiset(
            resolve_hierarchy(assets_df, "asset_id", "parent_asset_id")
        )

    assert actual == {
        (n, 0, math.ceil(3 * n / ASSET_ROW_COUNT), ending): 1
        for n in range(ASSET_ROW_COUNT)
    }
    assert metrics.fullest < ASSET_ROW_COUNT / 3


def test_rebalance_after_purge_shuffles_only_affected_expenses(spark, tmp_path):
    expense_ids = range(100, 1100)
    expenses = [{"expense_id": expense_id, "deleted": 0} for expense_id in expense_ids]
    share_keys = [
        (expense_id, asset_id)
        for expense_id in expense_ids
        for asset_id in range(10, 50)
    ]
    share_keys += [(expense_id, 1) for expense_id in expense_ids[::10]]
    shares = [
        {"expense_id": expense_id, "asset_id": asset_id, "share_pct": 2}
        for expense_id, asset_id in share_keys
    ]
    source = write_estate_database(
        tmp_path / "in", expenses=expenses, expense_shares=shares
    )
    store = TableStore(spark, str(tmp_path / "out"), source)

    with shuffles(spark) as metrics:
        adjustments_df = purge_and_rebalance(
            store, OWNER, "listings", col("listing_id") == 1, AUDIT
        )

    assert collect_multiset(adjustments_df, "expense_id", "new_pct") == {
        (expense_id, 22): 1 for expense_id in expense_ids[::10]
    }
    assert metrics.total < len(shares) / 2


def uses_broadcast(df) -> bool:
    assert df.collect()
    return "Broadcast" in df._jdf.queryExecution().executedPlan().toString()


def test_purge_audit_shuffles_only_references_to_purged_rows(spark, tables):
    purge = purge_every_twentieth_expense(tables)
    tables_after_purge = {
        name: df.where("expense_id % 20 > 0") for name, df in tables.items()
    }

    with shuffles(spark) as metrics:
        child_counts = collect_multiset(
            count_children_of_purged_rows(
                tables, tables_after_purge, [SHARE_FOREIGN_KEY], purge
            )
        )

    assert child_counts == {("fk", 400, 0): 1}
    assert metrics.total < SHARE_ROW_COUNT / 4
