"""Tests for table dependencies and disabling constraints."""

from __future__ import annotations

from collections import Counter

import pytest

from ledgerframe.jobs import constraints as jobs
from ledgerframe.sources.store import TableStore
from tests.support import (
    collect_multiset,
    collect_by_key,
    make_constraint,
    write_database,
)

CONSTRAINTS = [
    make_constraint("a_pk", "a", "P", "x", "y"),
    make_constraint("b_pk", "b", "P", "id"),
    make_constraint("c_uk", "c", "U", "code", status="DISABLED"),
    make_constraint("b_a", "b", "R", "a_y_first", "a_x_second", onto="a_pk"),
    make_constraint("b_b", "b", "R", "boss", onto="b_pk"),
    make_constraint("b_c", "b", "R", "code", onto="c_uk"),
    make_constraint("c_b", "c", "R", "b_id", onto="b_pk"),
    make_constraint("a_c", "a", "R", "code", onto="c_uk", status="DISABLED"),
    make_constraint("a_nowhere", "a", "R", "z", onto="unknown"),
    make_constraint("a_without_columns", "a", "R", onto="b_pk"),
    make_constraint("bin_pk", "BINDERS", "P", "id"),
    make_constraint("b_pk", "other", "P", "other_id", owner_name="branch"),
    make_constraint(
        "d_b", "d", "R", "b_id", onto="b_pk", owner_name="branch", r_owner_name="shop"
    ),
    make_constraint("d_other", "d", "R", "other_id", onto="b_pk", owner_name="branch"),
]


@pytest.fixture
def store(spark, tmp_path):
    source = write_database(tmp_path / "in", constraint_defs=CONSTRAINTS)
    return TableStore(spark, str(tmp_path / "out"), source)


def test_disable_all_skips_recycle_bin_tables_and_is_idempotent(store):
    jobs.disable_all(store)

    assert collect_by_key(store[jobs.PHASE_COUNTS], "phase", "count") == {1: 8, 2: 3}
    assert collect_multiset(store[jobs.EXCLUDED_TABLES]) == Counter(
        [("shop", "BINDERS")]
    )
    assert collect_multiset(store["constraint_defs"], "status") == {
        ("DISABLED",): 13,
        ("ENABLED",): 1,
    }
    assert jobs.disable_all(store).where("phase IS NOT NULL").isEmpty()


def test_disable_tables_cascades_to_foreign_keys_of_any_owner(store):
    disabled_df = jobs.disable_tables(store, ["no_such_table", "b"])

    assert collect_by_key(disabled_df, "constraint_name", "cause") == {
        **dict.fromkeys(["b_a", "b_b", "b_c"], "FOREIGN_KEY"),
        **dict.fromkeys(["c_b", "d_b", "a_without_columns"], "CASCADE"),
        "b_pk": "PRIMARY_KEY",
    }
    assert jobs.disable_tables(store, ["b"]).isEmpty()
