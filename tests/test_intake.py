"""Tests for parsing, validating and upserting loan contracts."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from ledgerframe.operators.loans import intake, screening
from tests.support import (
    collect_multiset,
    collect_by_key,
    loan,
    make_intake_message,
    settings,
    table,
)

# The malformed inputs are synthetic test data.
VALID_INPUTS = {
    "start_date": {
        "28/02/97": date(1997, 2, 28),
        " 1/3/2021 ": date(2021, 3, 1),
        "31/12/49": date(2049, 12, 31),
        "1/1/50": date(1950, 1, 1),
        "29/02/00": date(2000, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        "1/1/0049": date(49, 1, 1),
    },
    "term": {
        "360": 360,
        "-7": -7,
        "0000000000012": 12,
        "2147483647": 2**31 - 1,
        "  ": None,
    },
    "principal": {
        "8150,25": Decimal("8150.25"),
        "0,005": Decimal("0.01"),
        "-0,005": Decimal("-0.01"),
        "1,004" + "9" * 60: Decimal("1.00"),
        "0" * 60 + "7": Decimal("7.00"),
        "99999999999999,994": Decimal("99999999999999.99"),
    },
    "annual_rate_pct": {"1,9999995": Decimal("2.000000"), "": None, None: None},
}
INVALID_INPUTS = {
    "start_date": [
        "29/02/1900",
        "31/04/20",
        "0/1/20",
        "1/13/20",
        "1/1/202",
        "1/1/0000",
        "2020-01-01",
    ],
    "term": ["+5", "12,0", "1e2", "２４", "12\n", "\t12", "2147483648", "-", "1 2"],
    "principal": [
        "8150.25",
        "1.000,50",
        ",5",
        "5,",
        "\xa08400",
        "99999999999999,995",
        "9" * 80,
    ],
    "annual_rate_pct": ["n/d", "1000", "5%"],
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("field", VALID_INPUTS)
def test_parse_loans_casts_valid_fields_and_reports_invalid_fields(spark, field, ansi):
    cases = {text: (value, "") for text, value in VALID_INPUTS[field].items()}
    cases |= {text: (None, field) for text in INVALID_INPUTS[field]}
    messages = [
        make_intake_message(intake_id, 1, **{field: text})
        for intake_id, text in enumerate(cases)
    ]

    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed_df = intake.parse_loans(table(spark, "loan_intake", messages))
        assert collect_by_key(parsed_df, "intake_id", field, "errors") == dict(
            enumerate(cases.values())
        )


def test_errors_are_listed_in_column_order(spark):
    messages = [
        make_intake_message(
            1, 1, first_no="x", start_date="x", principal="x", plan_type=" french "
        )
    ]

    parsed_row = intake.parse_loans(table(spark, "loan_intake", messages)).first()

    assert (parsed_row.errors, parsed_row.plan_type) == (
        "start_date,principal,first_no",
        "french",
    )


def test_validation_reports_first_failure_and_quarantines_all_rejected_rows(spark):
    records = [
        loan(1),
        loan(1),
        loan(2, asset_id=None),
        loan(2, asset_id=7),
        loan(3, plan_type="BULLET", term=None),
        loan(4, plan_type="FRENCH ", payments_per_year=0),
        loan(5, "-1", payments_per_year=0),
        loan(6, "1000000000000", first_no=0),
        loan(7, term=10000),
        loan(8, term=2**31 - 1, first_no=-5),
        loan(9, "0", "0", term=9999, first_no=9999),
        loan(None),
    ]
    loans_df = table(spark, "loans", records)

    validation_df = screening.validate_loans(loans_df)

    assert collect_by_key(
        validation_df, "loan_id", "verdict", "instalments", "source_rows"
    ) == {
        1: ("OK", 12, 2),
        2: ("CONFLICT", 0, 2),
        3: ("MISSING", 0, 1),
        4: ("PLAN_TYPE", 0, 1),
        5: ("FREQUENCY", 0, 1),
        6: ("AMOUNT", 0, 1),
        7: ("NUMBERING", 0, 1),
        8: ("NUMBERING", 0, 1),
        9: ("OK", 1, 1),
    }
    rejected = collect_multiset(
        screening.get_rejected_loan_rows(loans_df, validation_df), "loan_id", "reason"
    )
    assert (
        rejected.total(),
        rejected[2, "CONFLICT"],
        rejected[None, "NO_LOAN_ID"],
    ) == (9, 2, 1)


def test_keeps_latest_valid_message_even_if_later_message_is_rejected(spark):
    messages = [
        make_intake_message(1, 10, day=2),
        make_intake_message(2, 10, day=2),
        make_intake_message(3, 10, day=1),
        make_intake_message(4, 10, day=None),
        make_intake_message(5, 10, day=9, term="soon"),
        make_intake_message(5, 10, day=9, term="soon"),
        make_intake_message(6, None),
    ]
    validated_df = intake.validate_messages(table(spark, "loan_intake", messages))

    assert collect_by_key(
        intake.get_latest_contracts(validated_df), "loan_id", "intake_id"
    ) == {10: 2}
    assert collect_by_key(
        intake.rejected_messages(validated_df), "intake_id", "reason", "errors", "term"
    ) == {
        5: ("MISSING", "term", "soon"),
        6: ("NO_LOAN_ID", "", "12"),
    }


def test_upsert_preserves_collateral_and_is_idempotent(spark):
    loan_book_df = table(
        spark, "loans", [loan(loan_id, asset_id=loan_id * 10) for loan_id in (1, 2, 3)]
    )
    contracts_df = table(spark, "loans", [loan(2), loan(3, term=6), loan(4)])

    merged_df = intake.upsert_loans(loan_book_df, contracts_df)
    rerun_df = intake.upsert_loans(merged_df.drop("outcome"), contracts_df)

    assert collect_by_key(merged_df, "loan_id", "term", "asset_id", "outcome") == {
        1: (12, 10, "UNCHANGED"),
        2: (12, 20, "UNCHANGED"),
        3: (6, 30, "UPDATED"),
        4: (12, None, "INSERTED"),
    }
    assert collect_multiset(rerun_df, "outcome") == {("UNCHANGED",): 4}
