"""Tests for cascade operations, previews and reports, checked against row-by-row traversal."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, expr, lit

from ledgerframe.functions.audit import AuditContext
from ledgerframe.operators.cascade import cascades, expiry, marking, previews, report
from ledgerframe.operators.catalog.schema import ForeignKey, get_enabled_foreign_keys
from ledgerframe.sources.database import create_literal_table
from tests import shop
from tests.shop import FOREIGN_KEYS, EDGES, ROWS, STAFF_EDGES, assert_tables_equal
from tests.support import (
    AUDIT,
    NOW,
    DELETED_NOW,
    collect_multiset,
    collect_by_key,
    make_catalog,
    make_constraint,
    shortest_distances,
)

REQUESTED_ROWS = [("teams", team_id) for team_id in (1, 2, 3, 4, 5, 6)]
STAFF_ROWS = [row for row in ROWS if row[0] in ("teams", "people")]


def get_deleted_flag(row):
    return ROWS[row][-3] if row[0] != "seats" else None


def is_marked(row):
    return ROWS[row][-3:-1] == (1, "tester")


SEEDS = [row for row in REQUESTED_ROWS if get_deleted_flag(row) == 0]
PURGE_DEPTHS = shortest_distances(EDGES, [*SEEDS, *filter(is_marked, ROWS)])


@pytest.fixture(scope="module")
def tables(spark):
    return shop.tables(spark)


@pytest.fixture(scope="module")
def seed(spark):
    return create_literal_table(
        spark, [(row[1],) for row in REQUESTED_ROWS] * 2 + [(None,), (999,)], "id int"
    )


def test_soft_delete_marks_seeds_and_all_children_of_marked_rows(tables, seed):
    marked_depths = shortest_distances(
        STAFF_EDGES, [*SEEDS, *filter(is_marked, STAFF_ROWS)]
    )
    updated_rows = {
        *SEEDS,
        *(child for parent, child in STAFF_EDGES if parent in marked_depths),
    }

    cascade = cascades.cascade_soft_delete(tables, FOREIGN_KEYS, "teams", seed, AUDIT)

    assert max(marked_depths.values()) > 2 and len(marked_depths) < len(STAFF_ROWS)
    assert set(cascade.changed_tables()) == {"teams", "people"}
    assert_tables_equal(
        cascade.changed_tables(),
        ROWS | {r: ROWS[r][:-3] + DELETED_NOW for r in updated_rows},
    )
    counts = {
        row[:2]: row[2] for row in report.count_affected_rows(tables, cascade).collect()
    }
    newly_marked = {row for row in marked_depths if not is_marked(row)}
    boss_fk_children = {
        child
        for parent, child in shop.EDGES_BY_FOREIGN_KEY["boss_fk"]
        if parent in marked_depths
    }
    assert counts["teams", "TABLE"] + counts["people", "TABLE"] == len(newly_marked)
    assert counts["people", "boss_fk"] == len(boss_fk_children & newly_marked)


def test_purge_traverses_unaudited_tables_and_can_resume_from_marked_rows(tables, seed):
    remaining_rows = {
        row: values for row, values in ROWS.items() if row not in PURGE_DEPTHS
    }

    cascade = cascades.cascade_purge(tables, FOREIGN_KEYS, "teams", seed, AUDIT)
    resumed_cascade = cascades.flag_purged(tables, replace(cascade, flagged={}))

    assert (
        {row[0] for row in PURGE_DEPTHS}
        == {row[0] for row in remaining_rows}
        == set(cascade.flagged)
    )
    assert_tables_equal(cascade.changed_tables(), remaining_rows)
    assert_tables_equal(resumed_cascade.changed_tables(), remaining_rows)
    expected_counts = Counter((row[0], "TABLE") for row in PURGE_DEPTHS)
    for fk_name, edges in shop.EDGES_BY_FOREIGN_KEY.items():
        expected_counts.update(
            (row[0], fk_name)
            for row in {child for parent, child in edges if parent in PURGE_DEPTHS}
        )
    report_rows = report.build_cascade_report(
        tables, FOREIGN_KEYS, cascade, list(tables)
    ).collect()
    assert {row[:2]: row[2] for row in report_rows} == expected_counts
    removed_counts = report.removed_rows(tables, resumed_cascade).collect()
    assert {row[:2]: row.rows_removed for row in removed_counts} == expected_counts


def test_purge_removes_previously_marked_rows_in_swept_tables_unreachable_from_root(
    tables,
):
    seeds = [
        row
        for row in ROWS
        if row[0] == "badges" and get_deleted_flag(row) == 0 and row[1] < 9
    ]
    purged_rows = shortest_distances(EDGES, [*seeds, *filter(is_marked, ROWS)])

    cascade = cascades.cascade_purge(
        tables, FOREIGN_KEYS, "badges", col("id") < 9, AUDIT, swept=["teams"]
    )

    remaining_rows = {
        row: values for row, values in ROWS.items() if row not in purged_rows
    }
    assert {row[0] for row in purged_rows} >= {"people", "seats"} and len(
        cascade.flagged
    ) == 4
    assert_tables_equal(
        cascades.flag_purged(tables, cascade).changed_tables(), remaining_rows
    )


def test_expiry_retains_all_ancestors_of_protected_rows(tables):
    audited_rows = [row for row in ROWS if row[0] != "seats"]
    rows = ROWS | {
        row: ROWS[row][:-3] + DELETED_NOW for row in audited_rows if row[1] % 3
    }
    expired_rows = {
        row for row in audited_rows if rows[row][-3] == 1 and rows[row][-1] is not None
    }
    retained_rows = shortest_distances(
        [edge[::-1] for edge in EDGES], set(audited_rows) - expired_rows
    )
    outcomes = {
        row: "HELD" if row in retained_rows else "REMOVED" for row in expired_rows
    }
    for parent, seat in shop.EDGES_BY_FOREIGN_KEY["person_fk"]:
        if outcomes.get(parent) == "REMOVED":
            outcomes[seat] = "REMOVED"
    marked_tables = {
        name: AUDIT.stamp(tables[name], expr("id % 3 > 0"), 1)
        for name in dict(audited_rows)
    }

    flagged_tables = expiry.flag_expired(
        tables | marked_tables, FOREIGN_KEYS, NOW.replace(year=2026), AUDIT
    )

    assert {(row[0], outcome) for row, outcome in outcomes.items()} >= {
        ("people", "HELD"),
        ("teams", "HELD"),
        ("people", "REMOVED"),
        ("seats", "REMOVED"),
    }
    assert_tables_equal(
        flagged_tables,
        {row: (*values, outcomes.get(row)) for row, values in rows.items()},
    )


def test_restore_cascades_to_deleted_children_and_stops_at_active_rows(tables):
    seeds = [
        row for row in STAFF_ROWS if row[0] == "teams" and get_deleted_flag(row) == 1
    ]
    previously_restored = [
        row for row in STAFF_ROWS if ROWS[row][-3:-1] == (0, "tester")
    ]
    reachable_rows = shortest_distances(
        [edge for edge in STAFF_EDGES if get_deleted_flag(edge[1]) == 1],
        seeds + previously_restored,
    )
    restored_rows = {
        row: (*ROWS[row][:-3], 0, "tester", NOW if row in seeds else None)
        for row in reachable_rows
        if get_deleted_flag(row) == 1
    }

    cascade = cascades.cascade_restore(tables, FOREIGN_KEYS, "teams", lit(True), AUDIT)

    assert len(restored_rows) > len(seeds)
    assert_tables_equal(cascade.changed_tables(), ROWS | restored_rows)


@pytest.mark.parametrize("run", [cascades.cascade_soft_delete, cascades.cascade_purge])
def test_cascade_without_active_seeds_is_noop_despite_previously_marked_rows(
    tables, run
):
    assert (
        run(tables, FOREIGN_KEYS, "teams", col("deleted") == 1, AUDIT).changed_tables()
        == {}
    )


def test_purge_of_unreferenced_root_changes_only_root_table(tables):
    cascade = cascades.cascade_purge(tables, FOREIGN_KEYS, "badges", lit(True), AUDIT)

    assert list(cascade.flagged) == ["badges"]
    remaining_rows = {
        row: ROWS[row]
        for row in ROWS
        if get_deleted_flag(row) != 0 and not is_marked(row)
    }
    assert_tables_equal(cascade.changed_tables(), remaining_rows)


def test_purge_rejects_unaudited_self_reference_and_unaudited_root(tables):
    self_referencing_fk = ForeignKey(
        "next_fk", "seats", ("place", "room"), FOREIGN_KEYS[-1].parent
    )

    with pytest.raises(cascades.UnauditedTableError, match="next_fk"):
        cascades.cascade_purge(
            tables, [*FOREIGN_KEYS, self_referencing_fk], "teams", lit(True), AUDIT
        )
    with pytest.raises(cascades.UnauditedTableError, match="root table seats"):
        cascades.cascade_purge(tables, FOREIGN_KEYS, "seats", lit(True), AUDIT)


def test_cascade_reaches_other_owner_only_through_cross_owner_foreign_keys(
    spark, tables
):
    catalog = make_catalog(
        spark,
        make_constraint("pk", "teams", "P", "id"),
        make_constraint("pk", "teams", "P", "id", owner_name="branch"),
        make_constraint(
            "to_branch", "seats", "R", "place", onto="pk", owner_name="branch"
        ),
        make_constraint(
            "to_shop",
            "seats",
            "R",
            "room",
            onto="pk",
            owner_name="branch",
            r_owner_name="shop",
        ),
        make_constraint("off", "teams", "R", "lead", onto="pk", status="DISABLED"),
    )
    database = {
        "teams": tables["teams"],
        "branch.teams": tables["teams"],
        "branch.seats": tables["seats"],
    }

    foreign_keys = get_enabled_foreign_keys(database, catalog, "shop")
    cascade = cascades.cascade_purge(
        database, foreign_keys, "teams", col("id") == SEEDS[0][1], AUDIT
    )

    assert [key.name for key in cascade.depths] == ["branch.to_shop"]
    purged_team_ids = {
        SEEDS[0][1],
        *(row[1] for row in ROWS if row[0] == "teams" and is_marked(row)),
    }
    remaining_seats = Counter(
        ROWS[row]
        for row in ROWS
        if row[0] == "seats" and ROWS[row][0] not in purged_team_ids
    )
    assert (
        collect_multiset(cascade.changed_tables()["branch.seats"])
        == remaining_seats
        != collect_multiset(tables["seats"])
    )


def test_delete_impact_counts_each_dependent_row_once_per_seed(tables, seed):
    expected = {}
    for seed_row in REQUESTED_ROWS:
        for row, depth in shortest_distances(EDGES, [seed_row]).items():
            row_count, max_depth = expected.get((seed_row[1], row[0]), (0, 0))
            expected[seed_row[1], row[0]] = row_count + 1, max(max_depth, depth)

    impact_df = previews.compute_delete_impact(tables, FOREIGN_KEYS, "teams", seed)

    assert {row[:2]: row[2:] for row in impact_df.collect()} == expected


def test_batch_plan_matches_sequential_batch_deletes(tables, seed):
    expected = Counter()
    for batch_size in (1, 2):
        marked_before = set(filter(is_marked, STAFF_ROWS))
        for batch_no, start in enumerate(range(0, len(SEEDS), batch_size), 1):
            marked_after = set(
                shortest_distances(
                    STAFF_EDGES, [*marked_before, *SEEDS[start : start + batch_size]]
                )
            )
            expected.update(
                (batch_size, batch_no, row[0]) for row in marked_after - marked_before
            )
            marked_before = marked_after

    plan_df = previews.plan_delete_batches(
        tables, FOREIGN_KEYS, "teams", seed, AUDIT, [1, 2]
    )

    assert {row[:3]: row[3] for row in plan_df.collect()} == expected


def test_orphan_detection_matches_full_composite_key_and_skips_null_keys(spark):
    rows = [(1, 1, 23), (2, 12, 3), (3, 1, 3), (4, None, 9)]
    child_df = create_literal_table(
        spark, [(*row, 0, None, None) for row in rows], shop.SCHEMAS["badges"]
    )
    parent_df = create_literal_table(
        spark, [(1, 23), (1, 23), (7, 3)], "hall int, spot int"
    )

    marked_df = marking.soft_delete_orphans(
        child_df, parent_df, {"room": "hall", "place": "spot"}, AUDIT
    )

    assert collect_by_key(marked_df, "id", "deleted") == {1: 0, 2: 1, 3: 1, 4: 0}


def test_supports_custom_audit_column_names(spark):
    audit = AuditContext("tester", NOW, "gone", "who", "moment")
    rows = [
        (1, 7, 0, None, None),
        (2, 7, 1, "x", None),
        (3, None, 1, "x", None),
        (4, 8, None, None, None),
    ]
    df = create_literal_table(
        spark, rows, "id int, site int, gone int, who string, moment timestamp_ntz"
    )

    deleted_df = marking.mark_deleted(df, lit(True), audit)
    restored_df = marking.restore_rows(df, col("id").isin(1, 3), audit, match_on="site")
    nullified_df = marking.nullify_marked_keys(deleted_df, ["site"], audit)

    assert collect_multiset(deleted_df.where("changed")) == Counter(
        [(1, 7, *DELETED_NOW, True)]
    )
    assert collect_multiset(restored_df.where("changed")) == Counter(
        [(2, 7, 0, "tester", NOW, True)]
    )
    assert collect_by_key(nullified_df, "id", "site", "cleared") == {
        1: (None, 1),
        2: (7, 0),
        3: (None, 0),
        4: (8, 0),
    }
