"""Tests for request and delete reports against hand-computed results on a small, dirty dataset.

Asset 1 is the parent of asset 2, which is the parent of asset 3. Listings 1 and 3 reference assets
1 and 3. Asset 5 is a child of asset 4, and both have listing 4 as their main listing. Expense 1
references listing 3, and expense 2 corrects expense 1.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from ledgerframe.plans import cascades, catalog, streams
from ledgerframe.plans.estate import BATCH_RUN, OWNER
from tests.small_estate import CONSTRAINTS, make_request
from tests.support import (
    EARLIER,
    collect_multiset,
    make_constraint_columns,
    make_constraint,
    loan,
    write_database,
)

LIVE = {"deleted": 0}
DELETED_BY_BATCH = {"deleted": 1, "deleted_by": "ops_batch", "deleted_at": EARLIER}
DELETED_BY_OTHER = {"deleted": 1, "deleted_by": "OPS_BATCH"}
DAY_1 = datetime(2024, 3, 1)
DAY_2 = datetime(2024, 3, 2)


def make_asset(asset_id, property_id, parent_id, listing_id, audit_fields):
    keys = {"asset_id": asset_id, "asset_no": 10 + asset_id, "property_id": property_id}
    return (
        keys
        | {"parent_asset_id": parent_id, "main_listing_id": listing_id}
        | audit_fields
    )


TABLES = {
    "assets": [
        make_asset(1, 1, None, 1, LIVE),
        make_asset(2, 2, 1, None, DELETED_BY_OTHER),
        make_asset(3, None, 2, None, LIVE),
        make_asset(4, 4, None, 4, DELETED_BY_BATCH),
        make_asset(5, 5, 4, 4, LIVE),
        make_asset(6, 5, 4, None, DELETED_BY_OTHER),
    ],
    "listings": [
        {"listing_id": 1, "asset_no": 11} | LIVE,
        {"listing_id": 3, "asset_no": 13},
        {"listing_id": 4, "asset_no": 14} | DELETED_BY_BATCH,
        {"listing_id": 7} | LIVE,
    ],
    "expenses": [
        {"expense_id": 1, "expense_no": 21, "listing_id": 3} | LIVE,
        {"expense_id": 2, "expense_no": 21, "corrects_expense_id": 1} | LIVE,
        {"expense_id": 3, "expense_no": 23} | DELETED_BY_BATCH,
    ],
    "expense_shares": [
        {"expense_id": 1, "asset_id": 1, "share_pct": Decimal(100)},
        *[{"expense_id": 2, "asset_id": 9, "share_pct": Decimal(100)}] * 2,
        *[{"expense_id": 3, "asset_id": 1}] * 2,
    ],
    "recharges": [
        {"recharge_id": recharge_id, "expense_id": expense_id, "asset_id": asset_id}
        | LIVE
        for recharge_id, (expense_id, asset_id) in enumerate(
            [(1, 1), (2, 9), (3, 1), (1, 5), (None, 4)], 1
        )
    ],
    "loans": [
        loan(1, asset_id=5),
        loan(1, asset_id=5),
        loan(2, asset_id=1),
        loan(3, asset_id=99),
    ],
    "work_requests": [
        *[make_request(1, "DELETE", physical="NO", listing_id=1, requested_by="ana")]
        * 2,
        make_request(2, "RESTORE", asset_no=12, requested_by="ana", received_at=DAY_2),
        make_request(3, "DELETE", physical="NO", listing_id=3, requested_at=None),
        make_request(4, "DELETE", physical="SI", listing_id=7),
        make_request(5, "DELETE", physical="no", listing_id=7, requested_at=DAY_2),
        make_request(6, None, listing_id=1, requested_at=DAY_2),
        make_request(
            7,
            "RESTORE",
            asset_no=15,
            requested_by="Ana",
            received_at=DAY_2 + timedelta(0, 1),
        ),
        make_request(8, "RESTORE", asset_no=13, requested_by="ana"),
        make_request(9, "REPAIR", expense_no=21),
        make_request(10, "REPAIR", expense_no=23),
        make_request(11, "REPAIR"),
    ],
}


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory):
    """Return a function that runs a query on the test database and returns its sorted rows."""
    disabled_fks = [
        make_constraint(
            f"{table}_asset_fk",
            table,
            "R",
            "asset_id",
            onto="assets_pk",
            status="DISABLED",
        )
        for table in ("loans", "recharges")
    ]
    corrects_fk = make_constraint(
        "corrects_fk", "expenses", "R", "corrects_expense_id", onto="expenses_pk"
    )
    owner_fields = {"owner_name": OWNER, "r_owner_name": OWNER}
    constraints = [
        record | owner_fields for record in (*CONSTRAINTS, *disabled_fks, corrects_fk)
    ]
    catalog_tables = {
        "constraint_defs": constraints,
        "constraint_columns": make_constraint_columns(constraints),
    }
    database_dir = write_database(
        tmp_path_factory.mktemp("estate"), **TABLES, **catalog_tables
    )
    return lambda query, *columns: sorted(
        collect_multiset(query(spark, database_dir), *columns).elements()
    )


def test_triage_evaluates_each_request_independently(rows_of):
    assert rows_of(cascades.triage_work_requests) == [
        (1, "READY", 1),
        (2, "READY", 1),
        (3, "NO_EFFECT", 1),
        (4, "READY", 1),
        (5, "BAD_MODE", 1),
        (6, "BAD_TYPE", 0),
        (7, "READY", 1),
        (8, "NO_EFFECT", 1),
        (9, "READY", 2),
        (10, "NO_EFFECT", 1),
        (11, "NO_TARGET", 0),
    ]


def test_replay_breaks_ties_by_id_and_orders_null_timestamps_first(rows_of):
    actual = rows_of(
        cascades.replay_request_log, "table_name", "row_id", "request_id", "deleted"
    )

    assert actual == [
        ("assets", 1, 1, 1),
        ("assets", 2, 2, 0),
        ("assets", 3, 2, 0),
        ("assets", 5, 7, 0),
        ("assets", 6, 7, 0),
        ("expenses", 1, 2, 0),
        ("expenses", 2, 2, 0),
        ("listings", 1, 1, 1),
        ("listings", 3, 2, 0),
    ]


def test_drift_reports_over_restored_rows_and_cascades_from_earlier_deletes(rows_of):
    assert rows_of(cascades.delete_restore_drift) == [
        ("assets", 2, 1, "OPS_BATCH", 0),
        ("assets", 5, 0, None, 1),
        ("listings", 3, None, None, 0),
    ]


def test_incomplete_cascades_report_nearest_deleted_ancestor(rows_of):
    assert rows_of(cascades.incomplete_cascades) == [
        ("assets", 3, 1, "assets", 2),
        ("assets", 5, 1, "assets", 4),
        ("expenses", 1, 3, "assets", 2),
        ("expenses", 2, 4, "assets", 2),
    ]


def test_purge_blockers_count_only_unmarked_children_including_duplicates(rows_of):
    assert rows_of(cascades.purge_blockers) == [
        ("assets", 4, "parent_fk", 2),
        ("expenses", 3, "share_expense_fk", 2),
        ("listings", 4, "main_listing_fk", 1),
    ]


def test_purge_orphans_include_only_newly_orphaned_rows(rows_of):
    assert rows_of(cascades.purge_loose_ends) == [
        *[("loans", 1, "loans_asset_fk")] * 2,
        ("recharges", 4, "recharges_asset_fk"),
        ("recharges", 5, "recharges_asset_fk"),
    ]


def test_restore_conflicts_report_restored_rows_with_deleted_parent(rows_of):
    assert rows_of(cascades.restore_conflicts) == [("assets", 6, "parent_fk")]


def test_dependency_cycles_list_foreign_keys_within_strongly_connected_components(
    rows_of,
):
    actual = rows_of(
        catalog.dependency_cycles, "constraint_name", "group_name", "group_size"
    )

    asset_cycle_rows = [
        (f"{key}_fk", "estate.assets", 2)
        for key in ("listed", "main_listing", "parent")
    ]
    assert actual == [("corrects_fk", "estate.expenses", 1), *asset_cycle_rows]


def test_streaming_soft_delete_updates_timestamps_on_children_of_earlier_deletes(
    rows_of,
):
    updated_ids = {"assets": range(1, 7), "expenses": (1, 2), "listings": (1, 3, 4)}
    expected = [
        (table, row_id, BATCH_RUN.at)
        for table, ids in updated_ids.items()
        for row_id in ids
    ]

    assert rows_of(streams.stream_soft_delete) == sorted(
        [*expected, ("expenses", 3, EARLIER)]
    )


def test_streaming_reference_check_requires_share_matching_composite_key(rows_of):
    assert rows_of(
        streams.stream_reference_check, "recharge_id", "verdict", "quarantined"
    ) == [
        (1, "OK", False),
        (2, "OK", False),
        (3, "PARENT_DELETED", True),
        (4, "ORPHAN", True),
        (5, "UNCHECKED", False),
    ]


def test_activity_deduplicates_requests_and_counts_late_only_after_a_full_day(rows_of):
    first_day = date(2024, 3, 1)
    second_day = date(2024, 3, 2)

    assert rows_of(streams.stream_request_activity) == [
        (first_day, "PURGE", 1, 0, 0),
        (first_day, "REPAIR", 3, 0, 0),
        (first_day, "RESTORE", 3, 1, 2),
        (first_day, "SOFT", 1, 0, 1),
        (second_day, "INVALID", 2, 0, 0),
    ]
