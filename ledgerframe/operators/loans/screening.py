"""Validate loan contracts before scheduling.

All other loan operators expect *valid* loans: one row per ``loan_id`` that passes these checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from ledgerframe.functions.amortization import PLAN_TYPES
from ledgerframe.sources.scratch import broadcast_if_small

TERM_COLUMNS = (
    "plan_type",
    "start_date",
    "term",
    "payments_per_year",
    "principal",
    "annual_rate_pct",
    "first_no",
)

# Larger values are placeholders or data entry errors. MAX_TERM also caps the rows per loan.
MAX_TERM = 9999
PRINCIPAL_LIMIT = 10**12

OK = "OK"
NO_LOAN_ID = "NO_LOAN_ID"


def instalment_count() -> Column:
    """Return the number of instalments from ``first_no`` to ``term``, or null if there are none."""
    return expr("if(first_no <= term, term - first_no + 1, NULL)")


def validate_terms() -> Column:
    """Return ``OK``, or the error code of the first check that the row's terms fail."""
    return expr(f"""
        CASE
            WHEN {" OR ".join(f"{name} IS NULL" for name in TERM_COLUMNS)} THEN 'MISSING'
            WHEN plan_type NOT IN {PLAN_TYPES} THEN 'PLAN_TYPE'
            WHEN payments_per_year < 1 THEN 'FREQUENCY'
            WHEN principal < 0 OR principal >= {PRINCIPAL_LIMIT} OR annual_rate_pct < 0
                THEN 'AMOUNT'
            WHEN first_no < 1 OR first_no > term OR term > {MAX_TERM} THEN 'NUMBERING'
            ELSE '{OK}'
        END""")


def validate_loans(loans: DataFrame) -> DataFrame:
    """Return one row per ``loan_id``, with its ``verdict``, ``instalments`` and ``source_rows``.

    Identical rows are deduplicated. An id with differing rows is marked ``CONFLICT``, and its
    other columns come from an arbitrary one of those rows.
    """
    row = struct(*(name for name in loans.columns if name != "loan_id"))
    contracts = (
        loans.where("loan_id IS NOT NULL")
        .groupBy("loan_id")
        .agg(
            F.min(row).alias("low"),
            F.max(row).alias("high"),
            count("*").alias("source_rows"),
        )
        .selectExpr("loan_id", "low.*", "low <> high AS conflict", "source_rows")
    )
    verdict = when(col("conflict"), "CONFLICT").otherwise(validate_terms())
    num_instalments = when(col("verdict") == OK, instalment_count()).otherwise(0)
    validated = contracts.withColumn("verdict", verdict).withColumn(
        "instalments", num_instalments
    )
    return validated.drop("conflict")


def get_valid_loans(loans: DataFrame) -> DataFrame:
    """Return the deduplicated loans that pass validation."""
    return validate_loans(loans).where(col("verdict") == OK).selectExpr(*loans.columns)


def get_rejected_loan_rows(loans: DataFrame, validated: DataFrame) -> DataFrame:
    """Return every rejected input row, with its ``reason`` taken from ``validated``."""
    rejected = validated.where(col("verdict") != OK)
    rejection_reasons = broadcast_if_small(
        rejected.selectExpr("loan_id", "verdict AS reason")
    )
    missing_id_rows = loans.where("loan_id IS NULL").withColumn(
        "reason", lit(NO_LOAN_ID)
    )
    return loans.join(rejection_reasons, "loan_id").unionByName(missing_id_rows)
