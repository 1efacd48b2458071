"""Tests for the jobs that persist the loan book and its repayment plans."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from ledgerframe.jobs import loans as jobs
from ledgerframe.operators.loans.schedules import build_repayment_schedule
from ledgerframe.sources.database import table_path
from ledgerframe.sources.store import KeyRangePartitioner, TableStore
from tests.support import (
    collect_multiset,
    collect_by_key,
    loan,
    make_intake_message,
    write_database,
)


def test_plan_job_overwrites_all_previous_output(spark, tmp_path):
    def run_plan_job(run_name, messages, plan_type="FRENCH"):
        source = write_database(tmp_path / run_name, loan_intake=messages)
        input_paths = table_path(source, "loan_intake"), table_path(source, "holidays")
        return jobs.build_plan(spark, *input_paths, str(tmp_path / "out"), plan_type)

    run_plan_job(
        "first",
        [
            make_intake_message(1, 1),
            make_intake_message(2, 2),
            make_intake_message(3, 3, term="?"),
        ],
    )
    run_plan_job(
        "second",
        [
            make_intake_message(4, 2, term="2"),
            make_intake_message(5, 1, term="1"),
            make_intake_message(6, None),
        ],
    )
    with pytest.raises(ValueError, match="plan type"):
        run_plan_job("third", [], plan_type="french")

    store = TableStore(spark, str(tmp_path / "out"))
    assert [row[:2] for row in jobs.get_sorted_plan(store).collect()] == [
        (1, 1),
        (2, 1),
        (2, 2),
    ]
    assert collect_by_key(store[jobs.CONTRACTS], "loan_id", "term") == {1: 1, 2: 2}
    assert collect_by_key(store[jobs.REJECTED_MESSAGES], "intake_id", "reason") == {
        6: "NO_LOAN_ID"
    }


def test_refresh_writes_only_changed_partitions_and_matches_full_rebuild(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(jobs, "PLAN_RANGES", KeyRangePartitioner("loan_id", width=1))
    source = write_database(
        tmp_path / "in",
        loans=[loan(1), loan(2), loan(3)],
        loan_intake=[
            make_intake_message(1, 2),
            make_intake_message(2, 3, term="4"),
            make_intake_message(3, 4, plan_type="GERMAN"),
        ],
    )
    store = TableStore(spark, str(tmp_path / "out"), source)

    first_run = collect_by_key(
        jobs.refresh_plans(store), "loan_id", "instalments", "rebuilt"
    )
    second_run = collect_by_key(
        jobs.refresh_plans(store), "loan_id", "instalments", "rebuilt"
    )

    assert first_run == {1: (12, False), 2: (12, False), 3: (4, True), 4: (12, True)}
    assert second_run == {
        loan_id: (count, False) for loan_id, (count, _) in first_run.items()
    }
    stored_plan_df = spark.read.parquet(*store.folders(jobs.PLAN).values())
    assert collect_multiset(stored_plan_df) == collect_multiset(
        build_repayment_schedule(store[jobs.LOAN_BOOK])
    )
    assert spark.read.parquet(f"{store.path}/{jobs.PLAN}/*/*=*").count() == 36 + 4 + 12


def test_close_book_accrues_interest_pro_rata_and_rerun_overwrites_only_its_date(
    spark, tmp_path
):
    def make_german_loan(loan_id, start_date, **overrides):
        return loan(
            loan_id,
            "1200",
            "12",
            plan_type="GERMAN",
            start_date=start_date,
            **overrides,
        )

    rate_change = {
        "change_id": 1,
        "loan_id": 3,
        "instalment_no": 2,
        "annual_rate_pct": Decimal(24),
    }
    source = write_database(
        tmp_path / "in",
        loans=[
            make_german_loan(1, date(2024, 10, 5)),
            make_german_loan(2, date(2024, 11, 30)),
            make_german_loan(3, date(2024, 10, 21)),
            make_german_loan(4, date(2023, 12, 31)),
            make_german_loan(5, date(2025, 1, 1)),
            make_german_loan(6, date(2024, 10, 5), first_no=4),
        ],
        rate_changes=[rate_change],
    )
    store = TableStore(spark, str(tmp_path / "out"), source)

    for closing_date in (
        date(2024, 12, 31),
        date(2024, 1, 1),
        date(1990, 1, 1),
        date(2024, 12, 31),
    ):
        positions_df = jobs.close_book(store, closing_date)

    # Loan 1 is 26 days into a 31-day period that ends on a Sunday; loan 3 has accrued 10 days.
    assert sorted(map(tuple, positions_df.collect())) == [
        (1, 3, 1000, Decimal("8.39"), Decimal("1008.39"), 110, date(2025, 1, 6)),
        (2, 2, 1100, 0, 1100, 111, date(2025, 1, 31)),
        (3, 3, 1000, Decimal("6.45"), Decimal("1006.45"), 120, date(2025, 1, 21)),
    ]
    counts_by_date = collect_multiset(store[jobs.POSITIONS], "closing_date")
    assert counts_by_date == {(date(2024, 12, 31),): 3, (date(2024, 1, 1),): 1}
