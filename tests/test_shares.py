"""Tests for share repair and expense allocation."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

from ledgerframe.jobs.shares import repair_shares
from ledgerframe.operators.shares.allocation import allocate_expenses
from ledgerframe.operators.shares.repair import (
    ShareLayout,
    preview_repairs,
    rebalance_shares,
    compute_share_residuals,
    find_smallest_shares,
)
from ledgerframe.sources.database import create_literal_table
from ledgerframe.sources.store import TableStore
from tests.support import (
    EARLIER,
    collect_multiset,
    collect_by_key,
    table,
    write_database,
)

# Maps expense_id to (shares before repair, shares after repair), each indexed by asset_id.
REPAIR_CASES = {
    1: (["33.33", "33.33", "33.33"], ["33.34", "33.33", "33.33"]),
    2: (["50", "30", "20.01"], ["50", "30", "20"]),
    3: (["60", "40"], ["60", "40"]),
    4: (["70", "40", "1"], ["70", "40", "-10"]),
    5: (["60", None], ["60", "40"]),
    6: ([None, None], [None, None]),
    7: ([None, "-5", "50"], [None, "50", "50"]),
    8: (["99999", "99999", "99999"], ["-199898", "99999", "99999"]),
}


def share(expense_id, asset_id, pct, version=0):
    return {
        "expense_id": expense_id,
        "asset_id": asset_id,
        "share_pct": pct and Decimal(pct),
        "row_version": version,
        "updated_at": EARLIER,
    }


SHARES = [
    share(expense_id, asset_id, pct)
    for expense_id, (before, _) in REPAIR_CASES.items()
    for asset_id, pct in enumerate(before)
]


def test_rebalance_adds_residual_to_smallest_share_and_is_idempotent(spark):
    expected = Counter(
        (*share(expense_id, asset_id, new, int(old != new)).values(), old != new)
        for expense_id, before_and_after in REPAIR_CASES.items()
        for asset_id, (old, new) in enumerate(zip(*before_and_after, strict=True))
    )

    repaired_df = rebalance_shares(table(spark, "expense_shares", SHARES))

    assert collect_multiset(repaired_df) == expected
    assert rebalance_shares(repaired_df.drop("changed")).where("changed").isEmpty()


def test_preview_residuals_and_smallest_shares_match_repair(spark):
    shares_df = table(spark, "expense_shares", SHARES)

    preview = collect_by_key(
        preview_repairs(shares_df), "expense_id", "asset_id", "out_of_range"
    )
    residuals = collect_by_key(
        compute_share_residuals(shares_df), "expense_id", "null_shares", "residual"
    )
    smallest_shares = collect_by_key(
        find_smallest_shares(shares_df),
        "expense_id",
        "asset_id",
        "smallest_pct",
        "tied_rows",
    )

    assert preview == {
        1: (0, False),
        2: (2, False),
        4: (2, True),
        5: (1, False),
        7: (1, False),
        8: (0, True),
    }
    assert (residuals[3], residuals[5], residuals[6]) == ((0, 0), (1, 40), (2, None))
    assert (smallest_shares[6], smallest_shares[7]) == ((0, 0, 2), (1, -5, 1))


def test_rebalance_updates_exactly_one_row_among_ties_and_duplicates(spark):
    records = [
        *[share(1, 5, "10")] * 3,
        *[share(2, 5, "10", version=1), share(2, 5, "10", version=None)],
        *[share(3, 5, "0"), share(3, 5, None)],
    ]

    repaired_df = rebalance_shares(table(spark, "expense_shares", records))

    assert collect_multiset(
        repaired_df, "expense_id", "share_pct", "row_version", "changed"
    ) == {
        (1, 10, 0, False): 2,
        (1, 80, 1, True): 1,
        (2, 10, 1, False): 1,
        (2, 90, None, True): 1,
        (3, 0, 0, False): 1,
        (3, 100, 1, True): 1,
    }


def test_rebalance_supports_custom_layout_and_total(spark):
    seats_df = create_literal_table(
        spark, [("x", "a", 3), ("x", "b", 2)], "board string, party string, seats int"
    )

    repaired_df = rebalance_shares(
        seats_df, layout=ShareLayout("board", "party", "seats", None, total=7)
    )

    assert collect_by_key(repaired_df, "party", "seats") == {"a": 3, "b": 4}


def test_job_repairs_exactly_the_expenses_matching_requested_numbers(spark, tmp_path):
    expenses = [
        {"expense_id": n, "expense_no": 70 if n < 3 else n} for n in REPAIR_CASES
    ]
    source = write_database(tmp_path / "in", expense_shares=SHARES, expenses=expenses)
    store = TableStore(spark, str(tmp_path / "out"), source)

    first_run_df = repair_shares(store, [70, 70, 999])
    second_run_df = repair_shares(store, [70])

    assert collect_multiset(first_run_df.where("changed"), "expense_id") == Counter(
        [(1,), (2,)]
    )
    assert second_run_df.where("changed").isEmpty()
    assert collect_multiset(store["expense_shares"]) == collect_multiset(
        first_run_df.drop("changed")
    )


def test_allocations_sum_to_expense_amount_regardless_of_shares(spark):
    amounts = {1: "100.00", 2: "-0.05", 4: "10", 5: "10", 6: "10", 7: None, 9: "0.01"}
    expenses = [
        {"expense_id": n, "amount": amt and Decimal(amt), "deleted": 0}
        for n, amt in amounts.items()
    ]
    expenses.append({"expense_id": 3, "amount": Decimal(1), "deleted": 1})
    near_half_shares = [
        share(9, 0, "25"),
        share(9, 0, "24.9999"),
        share(9, 1, "50.0001"),
    ]

    allocated_df = allocate_expenses(
        table(spark, "expenses", expenses),
        table(spark, "expense_shares", SHARES + near_half_shares),
    )

    assert {
        row[:2]: f"{row.allocated} {row.adjustment}" for row in allocated_df.collect()
    } == {
        **{(1, 0): "33.34 0.01", (1, 1): "33.33 0.00", (1, 2): "33.33 0.00"},
        **{(2, 0): "-0.03 0.00", (2, 1): "-0.02 0.00", (2, 2): "0.00 0.01"},
        **{(4, 0): "7.00 0.00", (4, 1): "4.00 0.00", (4, 2): "-1.00 -1.10"},
        **{
            (5, 0): "6.00 0.00",
            (5, 1): "4.00 4.00",
            (9, 0): "0.00 0.00",
            (9, 1): "0.01 0.00",
        },
    }
