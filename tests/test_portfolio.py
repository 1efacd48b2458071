"""Tests for loan portfolio reports against reference schedules computed with exact fractions."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import pytest

from ledgerframe.plans import loans as queries
from tests.exact_loans import add_months, periodic_rate, generate_schedule
from tests.support import collect_multiset, collect_by_key, loan, write_database

LOANS = [
    loan(1, "40000", "2", term=30, start_date=date(2019, 11, 30)),
    loan(
        2,
        "999.99",
        "7.125",
        term=26,
        first_no=14,
        plan_type="GERMAN",
        payments_per_year=4,
    ),
    loan(3, "100", "0", term=3, start_date=date(2020, 10, 31)),
    loan(4, "0", "5", term=2),
    loan(5, "5000", "11", term=40, first_no=40),
    loan(6, "7000", "3.5", term=25, plan_type="GERMAN"),
]
INVALID_LOANS = [
    loan(7, term=0),
    loan(None),
    loan(8, "1"),
    loan(8, "2"),
    loan(9, start_date=None),
]


@pytest.fixture(scope="module")
def book(tmp_path_factory) -> str:
    return write_database(
        tmp_path_factory.mktemp("book"), loans=[*LOANS, LOANS[0], *INVALID_LOANS]
    )


def test_expand_instalments_adds_counters_and_periodic_rate(spark, book):
    expected = Counter(
        (
            terms["loan_id"],
            number,
            number - 1,
            terms["term"] - number,
            float(periodic_rate(terms)),
        )
        for terms in LOANS
        for number in range(terms["first_no"], terms["term"] + 1)
    )

    assert collect_multiset(queries.expand_instalments(spark, book)) == expected


def test_year_end_balances_weight_rate_by_outstanding_balance(spark, book):
    balances_by_group = defaultdict(dict)
    for terms in LOANS:
        for loan_id, number, *_amounts, closing in generate_schedule(terms):
            start_date = terms["start_date"]
            group_key = start_date.year, add_months(start_date, number).year
            balances_by_group[group_key][loan_id] = (
                closing,
                closing * terms["annual_rate_pct"],
            )

    actual = {
        row[:2]: row[2:] for row in queries.year_end_balances(spark, book).collect()
    }

    assert actual.keys() == balances_by_group.keys()
    for group_key, loans in balances_by_group.items():
        balances, weighted_rates = zip(*loans.values())
        rate = (
            pytest.approx(float(sum(weighted_rates) / sum(balances)))
            if any(balances)
            else None
        )
        assert actual[group_key] == (sum(map(bool, balances)), sum(balances), rate)


def test_plan_types_are_compared_on_the_same_loan_terms(spark, book):
    def build_expected_row(terms):
        french, german = (
            list(generate_schedule(terms | {"plan_type": p}))
            for p in ("FRENCH", "GERMAN")
        )
        cheaper_instalments = (g[1] for g, f in zip(german, french) if g[2] < f[2])
        interest = (sum(row[3] for row in rows) for rows in (french, german))
        return (
            terms["loan_id"],
            *interest,
            french[0][2],
            german[0][2],
            next(cheaper_instalments, None),
        )

    assert collect_multiset(queries.compare_plan_types(spark, book)) == Counter(
        map(build_expected_row, LOANS)
    )


def test_reconciliation_finds_all_unbalanced_instalments(spark, book):
    def build_expected_row(terms):
        _ids, numbers, _payments, interest, paid, opening, closing = zip(
            *generate_schedule(terms)
        )
        unbalanced = [
            n
            for n, *row in zip(numbers, opening, paid, closing)
            if row[0] != sum(row[1:])
        ]
        drift = sum(paid) - terms["principal"]
        return (
            sum(paid),
            sum(interest),
            drift,
            len(unbalanced),
            min(unbalanced, default=None),
        )

    report_df = queries.reconcile_schedules(spark, book)

    expected = {terms["loan_id"]: build_expected_row(terms) for terms in LOANS}
    assert collect_by_key(report_df, *report_df.columns) == expected
