"""A small hand-written servicing database for the job and streaming tests.

Listing 1 is for asset 1, the parent of asset 2. Expense 1 references listing 1, and expense 2 is
split between assets 2 and 3. Listing 3 is for asset 3. Asset 4 and its listing 4 are soft-deleted.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from pathlib import Path

from tests.support import (
    Record,
    make_constraint_columns,
    make_constraint,
    write_database,
)

OWNER = "shop"

CONSTRAINTS = [
    make_constraint("assets_pk", "assets", "P", "asset_id"),
    make_constraint("assets_uk", "assets", "U", "asset_no"),
    make_constraint("listings_pk", "listings", "P", "listing_id"),
    make_constraint("expenses_pk", "expenses", "P", "expense_id"),
    make_constraint("shares_pk", "expense_shares", "P", "expense_id", "asset_id"),
    make_constraint("parent_fk", "assets", "R", "parent_asset_id", onto="assets_pk"),
    make_constraint(
        "main_listing_fk", "assets", "R", "main_listing_id", onto="listings_pk"
    ),
    make_constraint("listed_fk", "listings", "R", "asset_no", onto="assets_uk"),
    make_constraint("cause_fk", "expenses", "R", "listing_id", onto="listings_pk"),
    make_constraint(
        "share_expense_fk", "expense_shares", "R", "expense_id", onto="expenses_pk"
    ),
    make_constraint(
        "share_asset_fk", "expense_shares", "R", "asset_id", onto="assets_pk"
    ),
    make_constraint(
        "recharge_fk", "recharges", "R", "expense_id", "asset_id", onto="shares_pk"
    ),
]


def make_request(request_id: int, request_type: str | None, **overrides) -> Record:
    timestamp = datetime(2024, 3, 1)
    fields = {"request_id": request_id, "request_type": request_type, **overrides}
    return {"requested_at": timestamp, "received_at": timestamp, **fields}


def _make_records(columns: str, *rows: tuple) -> list[Record]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


TABLES = {
    "constraint_defs": CONSTRAINTS,
    "constraint_columns": make_constraint_columns(CONSTRAINTS),
    "assets": _make_records(
        "asset_id asset_no property_id parent_asset_id main_listing_id deleted",
        *[(1, 11, 1, None, 1, 0), (2, 12, 1, 1, None, 0), (3, 13, 3, None, 3, 0)],
        (4, 14, 4, None, None, 1),
    ),
    "listings": _make_records(
        "listing_id asset_no deleted", (1, 11, 0), (3, 13, 0), (4, 14, 1)
    ),
    "expenses": _make_records(
        "expense_id expense_no listing_id deleted", (1, 21, 1, 0), (2, 22, None, 0)
    ),
    "expense_shares": _make_records(
        "expense_id asset_id share_pct row_version",
        *[(1, 3, Decimal(100), 0), (2, 2, Decimal(70), 0), (2, 3, Decimal(30), 0)],
    ),
    "recharges": _make_records(
        "recharge_id expense_id asset_id deleted", (1, 2, 2, 0), (2, 2, 3, 0)
    ),
    "work_requests": [
        make_request(1, "DELETE", physical="SI", listing_id=1),
        make_request(2, "DELETE", physical="NO", listing_id=3),
        make_request(3, "RESTORE", asset_no=14),
        make_request(4, "REPAIR", expense_no=22),
        make_request(5, "DELETE", physical="SÍ", listing_id=3),
        make_request(6, "delete", physical="SI", listing_id=3),
    ],
}


def write_estate_database(database_dir: Path, **table_overrides: list[Record]) -> str:
    return write_database(database_dir, **(TABLES | table_overrides))
