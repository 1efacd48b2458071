"""Strict parsers for manually entered contract fields. Malformed input returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, nullif, replace, split_part, trim, when

from ledgerframe.functions.dates import try_make_date

# Accepted formats: "-360", "8150,25", and "28/02/97" or "1/3/2021".
INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(,[0-9]+)?\z"
DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|[0-9]{4})\z"

# Two-digit years below this are 20xx, the others 19xx.
CENTURY_PIVOT = 50


def clean_text(text: Column) -> Column:
    """Trim surrounding spaces and convert empty strings to null."""
    return nullif(trim(text), lit(""))


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as an ``int``."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a number with an optional decimal comma, rounding excess digits half away from zero."""
    number = replace(text, lit(","), lit(".")).try_cast(decimal_type)
    return when(text.rlike(DECIMAL_PATTERN), number)


def parse_date(text: Column) -> Column:
    """Parse a valid day/month/year date with a two- or four-digit year."""
    day, month, year = (
        split_part(text, lit("/"), lit(part_num)) for part_num in (1, 2, 3)
    )
    year_num = year.try_cast("int")
    century = (
        when(length(year) == 4, 0).when(year_num < CENTURY_PIVOT, 2000).otherwise(1900)
    )
    date = try_make_date(century + year_num, month.try_cast("int"), day.try_cast("int"))
    return when(text.rlike(DATE_PATTERN), date)
