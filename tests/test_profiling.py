"""Tests for key profiling error bounds, using tables large enough to saturate the sketches."""

from __future__ import annotations

import pytest

from ledgerframe.operators.catalog.schema import ColumnSet, ForeignKey, Key
from ledgerframe.operators.integrity import profiling
from tests.support import collect_by_key, settings

ROW_COUNT = 200_000


@pytest.fixture(scope="module")
def tables(spark):
    parents_df = spark.range(50_000).selectExpr("id", "id * 1000 AS sparse")
    children_df = spark.range(ROW_COUNT).selectExpr(
        "if(id % 10 = 0, NULL, id div 2) AS parent",
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 120 = 1 THEN -2 WHEN id % 300 = 2 THEN -3"
        " ELSE id END AS skewed",
        "id % 4 * 20000 AS few",
        "CAST(NULL AS bigint) AS unknown",
    )
    return {
        "parents": parents_df,
        "children": children_df,
        "empty": children_df.limit(0),
    }


def test_distinct_counts_are_within_tolerance_and_distinguish_composite_keys(
    spark, tables
):
    digits_df = spark.sql("SELECT * FROM VALUES (1, 23), (12, 3), (1, NULL) AS t(a, b)")
    column_sets = [
        ColumnSet("parent", "children", ("parent",)),
        ColumnSet("unknown", "children", ("few", "unknown")),
        ColumnSet("unique", "parents", ("id",)),
        ColumnSet("digits", "digits", ("a", "b")),
        ColumnSet("empty", "empty", ("few",)),
    ]

    estimates_df = profiling.estimate_key_uniqueness(
        tables | {"digits": digits_df}, column_sets
    )

    actual = collect_by_key(
        estimates_df, "constraint_name", "table_rows", "keyed_rows", "distinct_keys"
    )
    assert actual["unique"][2] <= 50_000
    assert actual == {
        "parent": (ROW_COUNT, 180_000, pytest.approx(100_000, rel=0.03)),
        "unknown": (ROW_COUNT, 0, 0),
        "unique": (50_000, 50_000, pytest.approx(50_000, rel=0.03)),
        "digits": (3, 2, 2),
        "empty": (0, 0, 0),
    }


def test_heavy_hitters_exclude_infrequent_keys_and_nulls(tables):
    column_sets = [
        ColumnSet(name, "children", (name,)) for name in ("skewed", "parent", "unknown")
    ]

    heavy_hitters_df = profiling.estimate_heavy_hitters(
        tables, [*column_sets, ColumnSet("e", "empty", ("few",))]
    )

    assert collect_by_key(heavy_hitters_df, "key_text", "keyed_rows", "child_rows") == {
        "-1": (ROW_COUNT, pytest.approx(ROW_COUNT / 3, abs=0.001 * ROW_COUNT)),
        "-2": (ROW_COUNT, pytest.approx(ROW_COUNT / 120, abs=0.001 * ROW_COUNT)),
    }


def test_approx_orphans_have_no_false_positives_and_match_across_broadcast_thresholds(
    spark, tables
):
    fk = ForeignKey("fk", "children", ("parent",), Key("pk", "parents", ("id",)))

    def collect_orphans(broadcast_threshold):
        with settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
        ):
            return collect_by_key(
                profiling.find_orphans_approx(tables, [fk]), "key_text", "orphan_rows"
            )

    actual = collect_orphans("32m")

    true_orphans = {
        str(value): 2 if value % 5 else 1 for value in range(50_000, 100_000)
    }
    assert actual.items() <= true_orphans.items()
    assert len(actual) > 0.99 * len(true_orphans)
    assert actual == collect_orphans("50k") == collect_orphans("-1")


def test_containment_is_within_tolerance_for_very_different_cardinalities(tables):
    candidates = profiling.discover_foreign_keys(
        tables, ["parents.id", "parents.sparse"]
    ).collect()

    actual = {
        (row.child_column, row.parent_column): row.containment for row in candidates
    }
    assert len(actual) == 10 * 2 - 2
    assert actual["children.few", "parents.id"] == 0.75
    assert actual["children.few", "parents.sparse"] == 1
    assert actual["children.parent", "parents.id"] == pytest.approx(0.5, abs=0.04)
    assert actual["parents.id", "parents.sparse"] == pytest.approx(0.001, abs=0.01)
    assert (
        actual["children.unknown", "parents.id"]
        is actual["empty.few", "parents.id"]
        is None
    )
