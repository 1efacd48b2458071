"""Tests for constraint checks, quarantine and the jobs that enable constraints."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr

from ledgerframe.jobs import constraints as jobs
from ledgerframe.jobs.cleanup import clean_up_schema
from ledgerframe.operators.catalog.schema import Check, Schema
from ledgerframe.operators.integrity.quarantine import assign_quarantine_rounds
from ledgerframe.sources.database import create_literal_table
from ledgerframe.sources.scratch import StagingArea
from ledgerframe.sources.store import TableStore
from tests import shop
from tests.small_estate import CONSTRAINTS, OWNER, write_estate_database
from tests.support import collect_multiset, collect_by_key, make_constraint

COMPOSITE_KEY_VALUES = [
    (1, 23),
    (12, 3),
    (5, 5),
    (5, 5),
    (7, None),
    (7, None),
    (8, None),
    (None, None),
    (None, None),
]


@pytest.fixture(scope="module")
def pairs(spark):
    return create_literal_table(spark, COMPOSITE_KEY_VALUES, "a int, b int")


def test_quarantine_matches_iterative_validation_of_all_tables(spark):
    keys = list({key.parent for key in shop.FOREIGN_KEYS})
    schema = Schema(keys, shop.FOREIGN_KEYS, [Check("not_nine", "people", "id <> 9")])
    remaining_rows = set(
        {(row[0], values): row for row, values in shop.ROWS.items()}.values()
    )

    def get_violations(row):
        constraint_names = {"not_nine"} if row == ("people", 9) else set()
        for key in (key for key in keys if key.table == row[0]):
            key_value = shop.value(row, key.columns)
            key_count = sum(
                other[0] == row[0] and shop.value(other, key.columns) == key_value
                for other in remaining_rows
            )
            if key_count > 1 or None in key_value:
                constraint_names.add(key.name)
        for key in (key for key in shop.FOREIGN_KEYS if key.table == row[0]):
            parents = {
                parent
                for parent, child in shop.EDGES_BY_FOREIGN_KEY[key.name]
                if child == row
            }
            if (
                None not in shop.value(row, key.columns)
                and not parents & remaining_rows
            ):
                constraint_names.add(key.name)
        return constraint_names

    expected, round_no = {}, 1
    while violations_by_row := {
        row: violations for row in remaining_rows if (violations := get_violations(row))
    }:
        expected |= {
            (row[0], shop.ROWS[row]): (round_no, violations)
            for row, violations in violations_by_row.items()
        }
        remaining_rows, round_no = (
            remaining_rows - violations_by_row.keys(),
            round_no + 1,
        )

    with StagingArea(spark) as staging:
        annotated_tables = assign_quarantine_rounds(shop.tables(spark), schema, staging)
        rows = [
            (name, row) for name, df in annotated_tables.items() for row in df.collect()
        ]

    assert round_no > 4
    assert {
        (name, row[:-2]): (row[-2], set(row[-1])) for name, row in rows if row[-2]
    } == expected
    assert len(rows) == len(expected) + len(remaining_rows)


@pytest.fixture
def store(spark, tmp_path):
    not_deleted_check = make_constraint(
        "listings_live_ck", "listings", "C", check_condition="deleted = 0"
    )
    source = write_estate_database(
        tmp_path / "in", constraint_defs=[*CONSTRAINTS, not_deleted_check]
    )
    return TableStore(spark, str(tmp_path / "out"), source)


def get_disabled_constraints(store):
    return {
        row[1]
        for row in store["constraint_defs"].where("status = 'DISABLED'").collect()
    }


def test_reload_leaves_failing_constraints_disabled_until_revalidated(store):
    expenses_df = store["expenses"]

    report_df = jobs.reload_table(
        store, OWNER, "expenses", expenses_df.withColumn("expense_id", expr("1L"))
    )

    assert collect_by_key(
        report_df,
        "constraint_name",
        "verdict_before",
        "verdict_after",
        "violations_after",
    ) == {
        "expenses_pk": ("VALID", "VIOLATED", 2),
        "cause_fk": ("VALID", "VALID", 0),
        "share_expense_fk": ("VALID", "BLOCKED", 2),
    }
    assert get_disabled_constraints(store) == {"expenses_pk", "share_expense_fk"}

    store.publish({"expenses": expenses_df})
    reasons = collect_by_key(
        jobs.enable_table_constraints(store, OWNER, ["expenses"]),
        "constraint_name",
        "reason",
    )

    assert reasons == {
        "expenses_pk": "OWN",
        "cause_fk": "OWN",
        "share_expense_fk": "INCOMING",
        "listings_pk": "REFERENCED",
    }
    assert get_disabled_constraints(store) == set()


def test_cleanup_reports_each_persisted_stage_and_leaves_other_owners_unchanged(
    spark, tmp_path
):
    not_deleted_check = make_constraint(
        "listings_live_ck", "listings", "C", check_condition="deleted = 0"
    )
    constraints = [
        *CONSTRAINTS,
        not_deleted_check,
        not_deleted_check | {"owner_name": "branch"},
    ]
    source = write_estate_database(tmp_path / "in", constraint_defs=constraints)

    report_df = clean_up_schema(spark, source, str(tmp_path / "out"), OWNER)

    assert set(collect_multiset(report_df)) == {
        (0, OWNER, 13, 0, 7, 14, 1),
        (1, OWNER, 0, 13, 0, 14, 1),
        (2, OWNER, 0, 13, 0, 13, 0),
        (3, OWNER, 13, 0, 7, 13, 0),
        *((stage, "branch", 1, 0, 0, None, None) for stage in range(4)),
    }
