"""Tests for loan repricing after interest rate reviews."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

from ledgerframe.operators.loans import repricing
from ledgerframe.operators.loans.schedules import AMOUNT_COLUMNS
from tests import exact_loans
from tests.support import collect_multiset, collect_by_key, loan, table


def make_rate_review(change_id, loan_id, instalment_no, rate, day=1):
    return {
        "change_id": change_id,
        "loan_id": loan_id,
        "instalment_no": instalment_no,
        "annual_rate_pct": rate and Decimal(rate),
        "agreed_at": day and datetime(2024, 1, day),
    }


def test_latest_valid_review_reamortizes_outstanding_balance(spark):
    loans = [loan(1, "40000", "1.99", term=360, start_date=date(2019, 5, 31)), loan(2)]
    reviews = [
        make_rate_review(1, 1, 7, "3", day=None),
        make_rate_review(2, 1, 13, "0.52", day=2),
        make_rate_review(3, 1, 361, "9", day=3),
        make_rate_review(4, 1, 20, "-1", day=4),
    ]

    repriced_df = repricing.reprice_loans(
        table(spark, "loans", loans), table(spark, "rate_changes", reviews)
    )

    assert collect_multiset(
        repriced_df, "principal", "first_no", "old_payment", "new_payment"
    ) == Counter([(Decimal("39015.28"), 13, Decimal("147.65"), Decimal("120.80"))])
    assert collect_multiset(
        repricing.rebase_loans(repriced_df), "start_date", "term", "first_no"
    ) == Counter([(date(2020, 5, 31), 348, 1)])


def test_rebasing_to_month_end_shifts_due_dates_in_longer_months(spark):
    loans = [
        loan(1, start_date=date(2021, 3, 30), first_no=2, term=5),
        loan(2, start_date=date(2021, 3, 31), first_no=2, term=5),
        loan(3, start_date=date(2021, 3, 29), first_no=2, term=5),
    ]

    rebased_df = repricing.rebase_loans(table(spark, "loans", loans))

    assert collect_by_key(rebased_df, "loan_id", "shifted_dates") == {1: 3, 2: 0, 3: 0}


def test_rate_periods_merge_equal_rates_and_use_latest_review_per_instalment(spark):
    loans = [loan(1, first_no=3), loan(2), loan(3)]
    reviews = [
        make_rate_review(1, 1, 2, "1"),
        make_rate_review(2, 1, 4, "6"),
        make_rate_review(3, 1, 6, "9", day=1),
        make_rate_review(4, 1, 6, "7", day=2),
        make_rate_review(4, 1, 6, "7", day=2),
        make_rate_review(5, 1, 8, "7"),
        make_rate_review(6, 1, 12, "6"),
        make_rate_review(7, 2, 1, "0"),
        make_rate_review(8, None, 5, "2"),
    ]

    periods_df = repricing.build_rate_periods(
        table(spark, "loans", loans), table(spark, "rate_changes", reviews)
    )

    assert collect_multiset(
        periods_df, "loan_id", "period_no", "from_no", "to_no", "annual_rate_pct"
    ) == Counter(
        [
            (1, 1, 3, 5, 6),
            (1, 2, 6, 11, 7),
            (1, 3, 12, 12, 6),
            (2, 1, 1, 12, 0),
            (3, 1, 1, 12, 6),
        ]
    )


def test_variable_rate_schedule_reamortizes_at_each_of_many_reviews(spark):
    loans = [
        loan(1, "90000.01", term=240),
        loan(2, "90000.01", term=240, plan_type="GERMAN"),
    ]
    rates = {number: str(number % 7 / 2) for number in range(3, 241, 2)}
    reviews = [
        make_rate_review(n * 10 + i, i, n, rate)
        for i in (1, 2)
        for n, rate in rates.items()
    ]
    expected = Counter()
    for record in loans:
        rows = exact_loans.generate_schedule(record)
        balance = record["principal"]
        for number in range(1, 241):
            if number in rates:
                terms = {
                    "principal": balance,
                    "first_no": number,
                    "annual_rate_pct": rates[number],
                }
                rows = exact_loans.generate_schedule({**record, **terms})
            row = next(rows)
            expected[row], balance = 1, row[-1]

    schedule_df = repricing.build_variable_rate_schedule(
        table(spark, "loans", loans), table(spark, "rate_changes", reviews)
    )

    assert (
        collect_multiset(schedule_df, "loan_id", "instalment_no", *AMOUNT_COLUMNS)
        == expected
    )


def test_invalid_reviews_report_first_validation_error_and_null_amounts(spark):
    reviews = [
        make_rate_review(1, None, None, None),
        make_rate_review(2, 1, 99, None),
        make_rate_review(3, 1, 5, "-0.1"),
        make_rate_review(4, 1, 13, "2"),
        make_rate_review(5, 1, -(2**31), "2"),
        make_rate_review(6, 1, 1, "0"),
    ]

    quotes_df = repricing.quote_rate_changes(
        table(spark, "loans", [loan(1, "1200")]), table(spark, "rate_changes", reviews)
    )

    assert collect_by_key(
        quotes_df, "change_id", "verdict", "balance", "old_payment", "new_payment"
    ) == {
        1: ("NO_LOAN", None, None, None),
        2: ("BAD_RATE", None, None, None),
        3: ("BAD_RATE", None, None, None),
        4: ("BAD_INSTALMENT", None, None, None),
        5: ("BAD_INSTALMENT", None, None, None),
        6: ("QUOTED", 1200, Decimal("103.28"), 100),
    }
