"""Tests for due date calculation and business-day rolling."""

from __future__ import annotations

from datetime import date

from pyspark.sql.functions import col

from ledgerframe.functions.dates import add_months_preserving_month_end
from ledgerframe.operators.loans.calendar import (
    find_closed_day_collections,
    roll_business_dates,
)
from ledgerframe.sources.database import create_literal_table
from tests import exact_loans
from tests.exact_loans import DAY
from tests.support import collect_by_key, table

# (month, start day, end day): simple, overlapping, adjacent, duplicate, full-month and invalid ranges.
HOLIDAY_RANGES = [
    *[
        (1, 1, 2),
        (1, 6, 6),
        (4, 9, 12),
        (4, 10, 11),
        (4, 9, 12),
        (5, 1, 2),
        (5, 3, 4),
        (6, 1, 30),
    ],
    *[(7, 29, 31), (9, 1, 3), (10, 12, 12), (12, 24, 26), (12, 25, 28), (12, 30, 31)],
    *[
        (8, 1, 31),
        (2, 27, 30),
        (3, 9, 5),
        (11, 0, 3),
        (11, 5, None),
        (13, 1, 1),
        (None, 1, 1),
    ],
]
HOLIDAYS = [
    {"cal_year": year, "cal_month": month, "day_start": start_day, "day_end": end_day}
    for year in range(2019, 2026)
    for month, start_day, end_day in HOLIDAY_RANGES
]
DAYS = [date(2018, 12, 1) + offset * DAY for offset in range(8 * 365)]


def make_days_df(spark, days):
    return create_literal_table(spark, [(day,) for day in days], "day date")


def test_add_months_preserves_month_end_and_clamps_other_days(spark):
    cases = [(day, months) for day in DAYS[:500] for months in (0, 1, 2, 13, 1200)]
    cases_df = create_literal_table(spark, cases, "start date, months int")

    result_df = cases_df.withColumn(
        "due", add_months_preserving_month_end(col("start"), col("months"))
    )

    due_dates = {(start, months): day for start, months, day in result_df.collect()}
    assert due_dates == {case: exact_loans.add_months(*case) for case in cases}
    assert due_dates[date(2019, 4, 30), 1] == date(2019, 5, 31)
    assert due_dates[date(2020, 2, 28), 1] == date(2020, 3, 28)
    assert due_dates[date(2019, 1, 30), 1] == date(2019, 2, 28)


def test_each_rule_rolls_date_only_once(spark):
    expected = {
        date(2020, 8, 15): (date(2020, 8, 17), 1),
        date(2019, 8, 15): (date(2019, 8, 16), 2),
        date(2021, 8, 15): (date(2021, 8, 16), 2),
        date(2020, 1, 5): (date(2020, 1, 7), 3),
        date(2019, 3, 31): (date(2019, 4, 1), 4),
        date(2020, 4, 10): (date(2020, 4, 13), 5),
        date(2019, 10, 12): (date(2019, 10, 13), 5),
        date(2019, 12, 31): (date(2020, 1, 1), 5),
        date(2019, 8, 20): (date(2019, 8, 20), 6),
        date(2019, 11, 30): (date(2019, 11, 30), 6),
    }
    holidays_df = table(spark, "holidays", HOLIDAYS)

    rolled_df = roll_business_dates(
        make_days_df(spark, expected), "day", holidays_df, rule_col="rule"
    )

    assert collect_by_key(rolled_df, "day", "effective_date", "rule") == expected


def test_collection_dates_match_reference_with_and_without_holidays(spark):
    for holidays_df, records in (
        (table(spark, "holidays", HOLIDAYS), HOLIDAYS),
        (None, []),
    ):
        rolled_df = roll_business_dates(make_days_df(spark, DAYS), "day", holidays_df)

        expected = {day: exact_loans.get_collection_date(day, records) for day in DAYS}
        assert collect_by_key(rolled_df, "day", "effective_date") == expected


def test_next_open_date_skips_consecutive_holidays_across_months_and_years(spark):
    holiday_dates = {
        day for day in DAYS + [DAYS[-1] + DAY] if exact_loans.is_holiday(day, HOLIDAYS)
    }

    def get_next_open_date(day: date) -> date:
        return get_next_open_date(day + DAY) if day in holiday_dates else day

    result_df = find_closed_day_collections(
        make_days_df(spark, DAYS), table(spark, "holidays", HOLIDAYS), "day"
    )

    assert collect_by_key(result_df, "day", "next_open_date") == {
        day: get_next_open_date(day) for day in holiday_dates & {*DAYS}
    }
