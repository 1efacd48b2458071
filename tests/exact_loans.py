"""Reference implementation of loan schedules, computed iteratively with exact fractions."""

from __future__ import annotations

import calendar
import math
from collections.abc import Iterable, Iterator
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

from tests.support import Record

DAY = timedelta(days=1)


def round_to_cents(amount: Fraction) -> Decimal:
    """Round to the nearest cent, with ties rounded away from zero."""
    cents = math.floor(abs(amount) * 100 + Fraction(1, 2))
    return Decimal(cents if amount >= 0 else -cents).scaleb(-2)


def periodic_rate(loan: Record) -> Fraction:
    return Fraction(loan["annual_rate_pct"]) / (100 * loan["payments_per_year"])


def generate_schedule(loan: Record) -> Iterator[tuple]:
    """Yield ``(loan_id, number, payment, interest, principal_paid, opening, closing)`` rows."""
    rate = periodic_rate(loan)
    balance = Fraction(loan["principal"])
    periods = loan["term"] - loan["first_no"] + 1
    fixed_principal = balance / periods
    level_payment = (
        balance * rate / (1 - (1 + rate) ** -periods) if rate else fixed_principal
    )
    for instalment_no in range(loan["first_no"], loan["term"] + 1):
        opening = balance
        interest = round_to_cents(balance * rate)
        if loan["plan_type"] == "FRENCH":
            payment = round_to_cents(level_payment)
            balance = balance * (1 + rate) - level_payment
        else:
            payment = round_to_cents(fixed_principal) + interest
            balance = balance - fixed_principal
        amounts = (
            payment,
            interest,
            payment - interest,
            round_to_cents(opening),
            round_to_cents(balance),
        )
        yield loan["loan_id"], instalment_no, *amounts


def add_months(start: date, months: int) -> date:
    year, month = divmod(start.year * 12 + start.month - 1 + months, 12)
    last_day = calendar.monthrange(year, month + 1)[1]
    return date(
        year,
        month + 1,
        last_day if (start + DAY).day == 1 else min(start.day, last_day),
    )


def range_end(day: date, holidays: Iterable[Record]) -> date | None:
    """Return the latest end date among the valid holiday ranges that contain ``day``."""
    end_dates = []
    for row in holidays:
        try:
            start = date(row["cal_year"], row["cal_month"], row["day_start"])
            end = start.replace(day=row["day_end"])
        except (TypeError, ValueError):
            continue
        if start.month != 8 and start <= day <= end:
            end_dates.append(end)
    return max(end_dates, default=None)


def get_collection_date(due: date, holidays: Iterable[Record]) -> date:
    if (due.month, due.day) == (8, 15):
        return due + (2 if due.weekday() == calendar.SATURDAY else 1) * DAY
    adjusted_date = due + DAY if due.weekday() == calendar.SUNDAY else due
    holiday_end = range_end(adjusted_date, holidays)
    return holiday_end + DAY if holiday_end else adjusted_date


def is_holiday(day: date, holidays: Iterable[Record]) -> bool:
    is_fixed_holiday = day.weekday() == calendar.SUNDAY or (day.month, day.day) == (
        8,
        15,
    )
    return is_fixed_holiday or range_end(day, holidays) is not None
