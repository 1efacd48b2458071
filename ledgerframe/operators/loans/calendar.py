"""Roll due dates forward past Sundays and holidays to their collection dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_add,
    date_sub,
    lag,
    lit,
    weekday,
    when,
)

from ledgerframe.functions.dates import (
    AUGUST,
    SATURDAY,
    is_august_holiday,
    is_sunday,
    try_make_date,
)

# Subtracting this from 9 August gives a January date. No run of non-business days spans 9 August.
_DAYS_TO_EARLY_AUGUST = 220


def explode_holiday_ranges(holidays: DataFrame) -> DataFrame:
    """Return one row per ``holiday`` date, with the latest ``range_end`` of the ranges covering it.

    August rows and ranges with an invalid start or end date are ignored. Regardless of input
    size, the years 1 to 9999 have under 3.7 million days, so the result is safe to
    broadcast.
    """
    year = col("cal_year")
    month = col("cal_month")
    ranges = holidays.where(month != AUGUST).select(
        try_make_date(year, month, col("day_start")).alias("range_start"),
        try_make_date(year, month, col("day_end")).alias("range_end"),
    )
    return (
        ranges.where("range_start <= range_end")
        .selectExpr("explode(sequence(range_start, range_end)) AS holiday", "range_end")
        .groupBy("holiday")
        .agg(F.max("range_end").alias("range_end"))
    )


def roll_business_dates(
    df: DataFrame,
    date_col: str,
    holidays: DataFrame | None,
    result_col: str = "effective_date",
    rule_col: str | None = None,
) -> DataFrame:
    """Add the collection date for each due date, and optionally the number of the rule applied.

    1. 15 August on a Saturday rolls forward two days.
    2. Any other 15 August rolls forward one day.
    3. A Sunday before a holiday rolls to the day after that holiday's range.
    4. Any other Sunday rolls forward one day.
    5. A holiday rolls to the day after its range.
    6. Any other day, including Saturday, is unchanged.

    A date is rolled only once, even if the result is another non-business day.
    """
    due_date = col(date_col)
    range_end = col("range_end")
    on_sunday = is_sunday(due_date)
    on_august_holiday = is_august_holiday(due_date)
    in_holiday_range = range_end.isNotNull()
    if holidays is None:
        df = df.withColumn("range_end", lit(None).cast("date"))
    else:
        lookup_date = date_add(due_date, on_sunday.cast("int"))
        holiday_dates = broadcast(explode_holiday_ranges(holidays))
        df = df.join(holiday_dates, lookup_date == col("holiday"), "left")

    rule = (
        when(on_august_holiday, when(weekday(due_date) == SATURDAY, 1).otherwise(2))
        .when(on_sunday, when(in_holiday_range, 3).otherwise(4))
        .otherwise(when(in_holiday_range, 5).otherwise(6))
    )
    applied_rule = col("_rule")
    rolled_date = (
        when(applied_rule == 6, due_date)
        .when(applied_rule.isin(3, 5), date_add(range_end, 1))
        .otherwise(date_add(due_date, when(applied_rule == 1, 2).otherwise(1)))
    )
    result = df.withColumn("_rule", rule).withColumn(result_col, rolled_date)
    result = result.drop("holiday", "range_end")
    return (
        result.withColumnRenamed("_rule", rule_col)
        if rule_col
        else result.drop("_rule")
    )


def find_closed_day_collections(
    df: DataFrame, holidays: DataFrame, date_col: str = "effective_date"
) -> DataFrame:
    """Return the rows dated on a non-business day, with the ``next_open_date`` after it."""
    day = col(date_col)
    next_day = date_add(day, 1)
    # Outside the holiday calendar, only a Sunday and 15 August can be adjacent non-business days.
    fallback_date = date_add(next_day, _is_always_closed(next_day).cast("int"))
    return (
        df.join(
            broadcast(_build_next_business_day_lookup(holidays)),
            day == col("closed_day"),
            "left",
        )
        .where(col("reopens").isNotNull() | _is_always_closed(day))
        .select(*df.columns, coalesce("reopens", fallback_date).alias("next_open_date"))
    )


def _is_always_closed(day: Column) -> Column:
    return is_sunday(day) | is_august_holiday(day)


def _build_next_business_day_lookup(holidays: DataFrame) -> DataFrame:
    """Map each holiday, and each Sunday adjacent to one, to the next business day.

    Like :func:`explode_holiday_ranges`, this has at most one row per day. Runs of non-business days
    are found within an August-to-August year, so a window partition never exceeds 366 rows.
    """
    day = col("closed_day")
    closed_days = (
        explode_holiday_ranges(holidays)
        .selectExpr(
            "holiday", "explode(sequence(holiday - 1, holiday + 1)) AS closed_day"
        )
        .where((day == col("holiday")) | is_sunday(day))
        .select(day, F.year(date_sub(day, _DAYS_TO_EARLY_AUGUST)).alias("season"))
        .repartition("season")
        .distinct()
    )
    season_window = Window.partitionBy("season").orderBy(day.desc())
    next_day = date_add(day, 1)
    day_after_run = when(~lag(day).over(season_window).eqNullSafe(next_day), next_day)
    run_boundaries = closed_days.withColumn("reopens", day_after_run)
    return run_boundaries.select(
        day, F.min("reopens").over(season_window).alias("reopens")
    )
