"""Tests for repayment schedules and derived metrics against an exact-fraction reference."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction

import pytest
from pyspark.errors import SparkRuntimeException

from ledgerframe.operators.loans import ledger, portfolio, schedules
from ledgerframe.operators.loans.schedules import AMOUNT_COLUMNS
from ledgerframe.operators.loans.yields import compute_effective_annual_yield
from tests import exact_loans
from tests.exact_loans import DAY, round_to_cents, add_months, periodic_rate
from tests.support import collect_multiset, collect_by_key, loan, table
from tests.test_calendar import HOLIDAYS

SCHEDULE_ROW_COLUMNS = ("loan_id", "instalment_no", *AMOUNT_COLUMNS)

# (principal, rate, other terms) covering half-cent rounding, boundary values and a mid-term start.
EDGE_CASE_TERMS = [
    ("1", "6", {}),
    ("100.50", "12", {"term": 1}),
    ("100.50", "12", {"term": 2}),
    ("8150", "1.5", {}),
    ("0.05", "0", {"term": 2}),
    ("39015.28", "0", {"term": 348}),
    ("0", "5", {}),
    ("0.01", "5", {}),
    ("1.40", "9", {"term": 400}),
    ("50000", "0.000001", {"term": 120}),
    ("1234.57", "999.999999", {"term": 40, "payments_per_year": 1}),
    ("7000", "3", {"payments_per_year": 2**31 - 1}),
    ("39015.28", "0.52", {"term": 360, "first_no": 13}),
]


def make_sample_loans() -> list:
    rng = random.Random(7)
    typical_terms = [
        (
            f"{rng.uniform(100, 900_000):.2f}",
            f"{rng.uniform(0, 12):.3f}",
            {"term": term},
        )
        for term in rng.choices([6, 24, 60, 180], k=20)
    ]
    combinations = [
        (plan, *case)
        for plan in ("FRENCH", "GERMAN")
        for case in EDGE_CASE_TERMS + typical_terms
    ]
    start_dates = [
        date(2019, month, 1) - rng.choice([1, 1, 2, 17]) * DAY for month in range(1, 13)
    ]
    return [
        loan(
            loan_id,
            principal,
            rate,
            plan_type=plan,
            start_date=rng.choice(start_dates),
            **terms,
        )
        for loan_id, (plan, principal, rate, terms) in enumerate(combinations)
    ]


LOANS = make_sample_loans()
FRENCH_LOANS = [record for record in LOANS if record["plan_type"] == "FRENCH"]
EXPECTED_SCHEDULES = {
    record["loan_id"]: list(exact_loans.generate_schedule(record)) for record in LOANS
}


def expected_collection_date(record, instalment_no: int) -> date:
    return exact_loans.get_collection_date(
        add_months(record["start_date"], instalment_no), HOLIDAYS
    )


@pytest.fixture(scope="module")
def book(spark):
    return table(spark, "loans", LOANS)


@pytest.fixture(scope="module")
def holidays(spark):
    return table(spark, "holidays", HOLIDAYS)


def test_thirty_year_mortgage_matches_known_values(spark):
    mortgage_df = table(spark, "loans", [loan(1, "40000", "1.99", term=360)])

    def get_thirteenth_instalment(schedule_df):
        return [
            str(schedule_df.where("instalment_no = 13").first()[name])
            for name in AMOUNT_COLUMNS[:4]
        ]

    assert get_thirteenth_instalment(schedules.build_french_schedule(mortgage_df)) == [
        "147.65",
        "64.70",
        "82.95",
        "39015.28",
    ]
    assert get_thirteenth_instalment(schedules.build_german_schedule(mortgage_df)) == [
        "175.23",
        "64.12",
        "111.11",
        "38666.67",
    ]


def test_both_plan_types_match_reference_to_the_cent(book):
    expected = Counter(row for rows in EXPECTED_SCHEDULES.values() for row in rows)

    assert (
        collect_multiset(
            schedules.build_repayment_schedule(book), *SCHEDULE_ROW_COLUMNS
        )
        == expected
    )


def test_german_schedule_is_exact_at_maximum_loan_terms(spark):
    record = loan(1, "999999999999.99", "999.999999", plan_type="GERMAN", term=9999)

    schedule_df = schedules.build_german_schedule(table(spark, "loans", [record]))

    assert collect_multiset(schedule_df, *SCHEDULE_ROW_COLUMNS) == Counter(
        exact_loans.generate_schedule(record)
    )


def test_balances_carry_forward_from_maximum_principal_to_zero(spark):
    record = loan(1, "999999999999.99", "7.123456", term=9999)

    rows = sorted(
        schedules.build_french_schedule(table(spark, "loans", [record])).collect()
    )

    balances = [record["principal"], *(row.closing_balance for row in rows)]
    assert balances == [*(row.opening_balance for row in rows), 0]


def test_invalid_loans_produce_no_rows_or_raise(spark):
    no_instalments_df = table(
        spark, "loans", [loan(1, first_no=13), loan(2, term=None)]
    )
    negative_rate_df = table(spark, "loans", [loan(3, rate="-1")])

    assert schedules.build_repayment_schedule(no_instalments_df).collect() == []
    with pytest.raises(SparkRuntimeException, match="loan 3 cannot be scheduled"):
        schedules.build_repayment_schedule(negative_rate_df).collect()


def test_annuity_terms_return_unrounded_factor_and_payment(spark):
    def compute_factor(record, periods: int) -> Fraction:
        rate = periodic_rate(record)
        return (1 - (1 + rate) ** -periods) / rate if rate else Fraction(periods)

    rows = schedules.compute_annuity_terms(
        table(spark, "loans", FRENCH_LOANS)
    ).collect()

    assert len(rows) == sum(
        len(EXPECTED_SCHEDULES[record["loan_id"]]) for record in FRENCH_LOANS
    )
    for row in rows:
        record = LOANS[row.loan_id]
        annuity_factor = compute_factor(record, record["term"] - row.instalment_no + 1)
        payment = Fraction(record["principal"]) / compute_factor(
            record, len(EXPECTED_SCHEDULES[row.loan_id])
        )
        assert row[2:] == pytest.approx(
            (float(annuity_factor), float(payment)), rel=1e-13
        )


def test_first_instalment_avoids_intermediate_rounding(spark):
    # The interest is exactly half a cent, so it and the principal both round up.
    row = ledger.compute_first_instalments(
        table(spark, "loans", [loan(1, "1", "6")])
    ).first()

    assert [str(row[name]) for name in AMOUNT_COLUMNS] == [
        "0.09",
        "0.01",
        "0.09",
        "1.00",
        "0.92",
    ]


def test_carry_forward_fills_one_row_ahead_and_preserves_existing_values(spark):
    schedule_df = spark.sql("""
        SELECT *, 12.0 AS annual_rate_pct, 12 AS payments_per_year FROM VALUES
            (1, 1, 50.00, 10.00, 40.00, 1000.00, 960.50), (1, 2, 50.00, NULL, NULL, NULL, NULL),
            (1, 3, 50.00, NULL, NULL, NULL, 800.00), (1, 4, 50.00, 7.77, NULL, NULL, 700.00),
            (2, 5, 50.00, NULL, NULL, NULL, NULL)
        AS t(loan_id, instalment_no, payment, interest, principal_paid, opening_balance,
             closing_balance)""")

    filled = collect_by_key(
        ledger.carry_forward_balances(schedule_df), "instalment_no", *AMOUNT_COLUMNS[1:]
    )

    assert {number: " ".join(map(str, row)) for number, row in filled.items()} == {
        1: "10.00 40.00 1000.00 960.50",
        2: "9.61 40.40 960.50 None",
        3: "None None None 800.00",
        4: "7.77 42.00 800.00 700.00",
        5: "None None None None",
    }


def test_roll_forward_schedule_matches_recurrence_until_overflow(spark):
    diverging_loans = [
        loan(loan_id, principal, "333.333333", term=300, payments_per_year=1)
        for loan_id, principal in ((100, "1234.56"), (101, "0.02"))
    ] + [
        loan(102, "100.01", "50", term=300, payments_per_year=1),
        loan(103, "100.13", "300", term=30),
    ]
    records = FRENCH_LOANS + diverging_loans
    expected = Counter()
    for record in records:
        balance = record["principal"]
        payment = next(exact_loans.generate_schedule(record))[2]
        for number in range(record["first_no"], record["term"] + 1):
            interest = round_to_cents(Fraction(balance) * periodic_rate(record))
            amounts = (
                payment,
                interest,
                payment - interest,
                balance,
                balance - payment + interest,
            )
            if max(map(abs, amounts)) >= 10**14:
                break
            expected[record["loan_id"], number, *amounts] += 1
            balance = amounts[-1]

    assert (
        collect_multiset(
            ledger.build_roll_forward_schedule(table(spark, "loans", records))
        )
        == expected
    )


def test_cash_flow_counts_distinct_loans_per_month(book, holidays):
    rows_by_month = defaultdict(list)
    for record in LOANS:
        for row in EXPECTED_SCHEDULES[record["loan_id"]]:
            rows_by_month[
                record["plan_type"],
                expected_collection_date(record, row[1]).replace(day=1),
            ].append(row)
    expected = Counter()
    for key, rows in rows_by_month.items():
        totals = (sum(row[column] for row in rows) for column in (2, 3, 4))
        expected[*key, len(rows), len({row[0] for row in rows}), *totals] += 1

    assert any(row[2] > row[3] for row in expected)
    assert (
        collect_multiset(portfolio.compute_monthly_cash_flow(book, holidays))
        == expected
    )


def test_rate_shock_reamortizes_from_first_instalment_on_or_after_shock_date(spark):
    loans_df = table(
        spark, "loans", [loan(1, "1200", "0.5", plan_type="GERMAN"), loan(2, term=5)]
    )

    on_due_date_df = portfolio.compute_rate_shock_impact(
        loans_df, date(2020, 7, 10), [-100, 1150]
    )
    day_after_df = portfolio.compute_rate_shock_impact(loans_df, date(2020, 7, 11), [0])

    assert collect_multiset(on_due_date_df) == Counter(
        [(-100, "GERMAN", 1, 700, 100, 0), (1150, "GERMAN", 1, 700, 107, 28)]
    )
    assert collect_multiset(day_after_df, "balance") == Counter([(600,)])


def test_present_value_at_effective_yield_equals_principal(book, holidays):
    actual = collect_by_key(
        compute_effective_annual_yield(book, holidays),
        "loan_id",
        "origin_date",
        "annual_factor",
    )

    loans_with_payments = [
        record
        for record in LOANS
        if any(row[2] for row in EXPECTED_SCHEDULES[record["loan_id"]])
    ]
    assert set(actual) == {
        record["loan_id"]
        for record in loans_with_payments
        if record["payments_per_year"] == 12
    }
    for loan_id, (origin_date, factor) in actual.items():
        record = LOANS[loan_id]
        present_value = sum(
            float(row[2])
            * factor
            ** -((expected_collection_date(record, row[1]) - origin_date).days / 365)
            for row in EXPECTED_SCHEDULES[loan_id]
        )
        assert origin_date == add_months(record["start_date"], record["first_no"] - 1)
        assert present_value == pytest.approx(float(record["principal"]), rel=1e-10)


def test_payment_quantiles_are_observed_values_within_rank_error(book):
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    payments = defaultdict(list)
    for record in LOANS:
        for row in EXPECTED_SCHEDULES[record["loan_id"]]:
            payments[
                record["plan_type"], add_months(record["start_date"], row[1]).year
            ].append(row[2])

    estimates = portfolio.estimate_payment_quantiles(book, quantiles).collect()

    assert {row[:2]: row.instalments for row in estimates} == {
        k: len(v) for k, v in payments.items()
    }
    for row in estimates:
        for name, quantile in quantiles.items():
            ranks = [
                n
                for n, value in enumerate(sorted(payments[row[:2]]), 1)
                if value == row[name]
            ]
            rank_error = min(abs(rank - quantile * row.instalments) for rank in ranks)
            assert rank_error <= 0.002 * row.instalments + 1
