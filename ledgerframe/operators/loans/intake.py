"""Parse, validate and upsert loans from the feed of manually entered contracts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, struct, when

from ledgerframe.functions.money import MONEY
from ledgerframe.functions.parsing import (
    clean_text,
    parse_date,
    parse_decimal,
    parse_integer,
)
from ledgerframe.operators.keyed import get_latest_per_key
from ledgerframe.operators.loans.screening import (
    NO_LOAN_ID,
    OK,
    TERM_COLUMNS,
    validate_terms,
)

# Sort key for a loan's messages; the highest value identifies the latest message.
MESSAGE_ORDER = ("sent_at", "intake_id")

UNCHANGED = "UNCHANGED"

_PARSERS = {
    "start_date": parse_date,
    "term": parse_integer,
    "payments_per_year": parse_integer,
    "principal": partial(parse_decimal, decimal_type=MONEY),
    "annual_rate_pct": partial(parse_decimal, decimal_type="decimal(9,6)"),
    "first_no": parse_integer,
}


def parse_loans(messages: DataFrame) -> DataFrame:
    """Parse each message's contract fields into typed columns, preserving other columns.

    Invalid values never fail the job. Empty and unparseable strings become null, and columns
    that fail to parse are listed in the comma-separated ``errors`` column.
    """
    cleaned = messages.withColumns(
        {name: clean_text(col(name)) for name in TERM_COLUMNS}
    )
    parsed_columns = {name: parse(col(name)) for name, parse in _PARSERS.items()}
    parsed = cleaned.withColumns({**parsed_columns, "_text": struct(*_PARSERS)})
    parse_errors = (
        expr(f"if({name} IS NULL AND _text.{name} IS NOT NULL, '{name}', NULL)")
        for name in _PARSERS
    )
    return parsed.withColumn("errors", concat_ws(",", *parse_errors)).drop("_text")


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse messages and add a ``verdict``; rejected rows keep their raw text in ``as_typed``."""
    parsed = parse_loans(messages.withColumn("as_typed", struct(*TERM_COLUMNS)))
    verdict = when(col("loan_id").isNull(), NO_LOAN_ID).otherwise(validate_terms())
    validated = parsed.withColumn("verdict", verdict)
    return validated.selectExpr(
        "loan_id",
        *MESSAGE_ORDER,
        *TERM_COLUMNS,
        "verdict",
        "errors",
        f"if(verdict = '{OK}', NULL, as_typed) AS as_typed",
    )


def rejected_messages(validated: DataFrame) -> DataFrame:
    """Return distinct rejected messages with their raw values, ``reason`` and parse errors."""
    rejected = validated.where(col("verdict") != OK)
    return rejected.selectExpr(
        "intake_id", "loan_id", "as_typed.*", "sent_at", "verdict AS reason", "errors"
    ).distinct()


def get_latest_contracts(validated: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each loan's latest accepted message, with ``aggregates`` over all its accepted ones.

    A later rejected message does not supersede an accepted one. Arrival order has no effect.
    """
    accepted = validated.where(col("verdict") == OK)
    contracts = accepted.selectExpr("loan_id", *MESSAGE_ORDER, *TERM_COLUMNS)
    return get_latest_per_key(contracts, ["loan_id"], MESSAGE_ORDER, *aggregates)


def upsert_loans(existing_loans: DataFrame, contracts: DataFrame) -> DataFrame:
    """Upsert ``contracts`` into ``existing_loans``; both must have one row per loan.

    ``outcome`` is ``INSERTED``, ``UPDATED`` or ``UNCHANGED``. Existing columns that are not
    contract terms keep their values, and are null for new loans.
    """
    terms = struct(*TERM_COLUMNS)
    target = existing_loans.withColumn("old", terms).drop(*TERM_COLUMNS)
    merged = target.join(
        contracts.select("loan_id", terms.alias("new")), "loan_id", "full"
    )
    columns = (
        f"coalesce(new, old).{name} AS {name}" if name in TERM_COLUMNS else name
        for name in existing_loans.columns
    )
    return merged.selectExpr(
        *columns,
        f"""CASE WHEN old IS NULL THEN 'INSERTED' WHEN new <> old THEN 'UPDATED'
                 ELSE '{UNCHANGED}' END AS outcome""",
    )
