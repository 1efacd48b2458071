"""Calendar arithmetic for due dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    date_add,
    date_sub,
    dayofmonth,
    last_day,
    lit,
    lpad,
    weekday,
    when,
)

# Day numbers as returned by Spark's weekday().
SATURDAY = 5
SUNDAY = 6

# 15 August is always a non-business day, regardless of the holiday calendar.
AUGUST = 8
AUGUST_HOLIDAY = 15


def add_months_preserving_month_end(start: Column, months: Column) -> Column:
    """Add ``months`` to ``start``, keeping month-end dates at month end.

    Other dates keep their day of month, clamped to the length of the target month. Spark's
    built-in ``add_months`` would turn 30 June into 30 July.
    """
    month_end_offset = (last_day(start) == start).cast("int")
    return date_sub(
        add_months(date_add(start, month_end_offset), months), month_end_offset
    )


def month_index(day: Column) -> Column:
    """Return the number of months from January of year 0 to the month of ``day``."""
    return F.year(day) * 12 + F.month(day) - 1


def try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a Gregorian date, returning null if it is invalid or outside the years 1 to 9999."""
    dash = lit("-")
    date_str = concat(lpad(year.cast("string"), 4, "0"), dash, month, dash, day)
    return when(year.between(1, 9999), date_str.try_cast("date"))


def is_sunday(day: Column) -> Column:
    """Check whether ``day`` is a Sunday."""
    return weekday(day) == SUNDAY


def is_august_holiday(day: Column) -> Column:
    """Check whether ``day`` is 15 August."""
    return (dayofmonth(day) == AUGUST_HOLIDAY) & (F.month(day) == AUGUST)
