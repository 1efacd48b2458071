"""Shared helpers for building test tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerframe.functions.audit import AuditContext
from ledgerframe.operators.catalog.definitions import Catalog
from ledgerframe.sources.schemas import SCHEMAS

Record = Mapping[str, Any]

NOW = datetime(2025, 3, 30, 2, 30)
EARLIER = datetime(2024, 5, 6, 7, 8)
AUDIT = AuditContext("tester", NOW)

# Values of the three audit columns.
LIVE = (0, None, None)
DELETED_NOW = (1, "tester", NOW)
DELETED_EARLIER = (1, "tester", EARLIER)
DELETED_BY_OTHER = (1, "Tester", EARLIER)


def make_arrow_table(name: str, records: Iterable[Record]) -> pa.Table:
    """Build an Arrow table with the schema declared for ``name``; missing fields become null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, records: Iterable[Record]) -> DataFrame:
    """Build a Spark DataFrame from ``records`` using :func:`make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(name, records), SCHEMAS[name])


def write_database(database_dir: Path, **tables: Iterable[Record]) -> str:
    """Write all declared tables as Parquet and return the directory; omitted tables are empty."""
    database_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            database_dir / f"{name}.parquet",
        )
    return str(database_dir)


def loan(
    loan_id: int | None, principal: str = "1000", rate: str = "6", **terms: Any
) -> Record:
    """Build a valid twelve-month loan record; ``terms`` overrides the default fields."""
    return {
        "loan_id": loan_id,
        "plan_type": "FRENCH",
        "start_date": date(2020, 1, 10),
        "term": 12,
        "payments_per_year": 12,
        "principal": Decimal(principal),
        "annual_rate_pct": Decimal(rate),
        "first_no": 1,
        **terms,
    }


def make_intake_message(
    intake_id: int, loan_id: int | None, day: int | None = 1, **text: Any
) -> Record:
    """Build a valid raw contract sent on ``day`` of January 2024; ``text`` overrides fields."""
    return {
        "intake_id": intake_id,
        "loan_id": loan_id,
        "plan_type": "FRENCH",
        "start_date": "10/01/20",
        "term": "12",
        "payments_per_year": "12",
        "principal": "1000",
        "annual_rate_pct": "6",
        "first_no": "1",
        "sent_at": day and datetime(2024, 1, day),
        "received_at": datetime(2024, 2, 1),
        **text,
    }


def make_constraint(
    name: str, table_name: str, kind: str, *columns: str, **overrides: Any
) -> Record:
    """Build an enabled constraint (default owner ``shop``); ``onto`` names the referenced key."""
    owner = overrides.get("owner_name", "shop")
    return {
        "owner_name": owner,
        "constraint_name": name,
        "table_name": table_name,
        "constraint_type": kind,
        "status": "ENABLED",
        "r_owner_name": owner if "onto" in overrides else None,
        "r_constraint_name": overrides.get("onto"),
        "columns": columns,
        **overrides,
    }


def make_constraint_columns(constraints: Iterable[Record]) -> list[Record]:
    """Build ``constraint_columns`` rows from :func:`make_constraint` records, in reverse order."""
    return [
        {**record, "column_name": name, "column_position": position}
        for record in constraints
        for position, name in enumerate(record["columns"], 1)
    ][::-1]


def make_catalog(spark: SparkSession, *constraints: Record) -> Catalog:
    """Build a catalog from :func:`make_constraint` records."""
    return Catalog(
        table(spark, "constraint_defs", constraints),
        table(spark, "constraint_columns", make_constraint_columns(constraints)),
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of tuples."""
    return Counter(tuple(row) for row in df.select(*columns or ["*"]).collect())


def collect_by_key(df: DataFrame, key_col: str, *columns: str) -> dict:
    """Collect a dict mapping the unique ``key_col`` to one column value or a tuple of several."""
    rows = df.select(key_col, *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key_col} repeats"
    return values_by_key


def shortest_distances(edges: Collection[tuple], sources: Iterable) -> dict:
    """Return the fewest ``(src, dst)`` edges from any source to each reachable node, using BFS."""
    distances = dict.fromkeys(sources, 0)
    for depth in count(1):
        frontier = {
            dst for src, dst in edges if src in distances and dst not in distances
        }
        if not frontier:
            return distances
        distances |= dict.fromkeys(frontier, depth)


def open_duckdb(database_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with one view per table in ``database_dir``."""
    connection = duckdb.connect()
    for path in Path(database_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(path.stem)
    return connection


def assert_matches_sql(result: pa.Table, database_dir: str, query: str) -> None:
    """Assert that ``result`` has exactly the columns, types and rows returned by ``query``."""
    with open_duckdb(database_dir) as connection:
        connection.register("actual", result)
        connection.execute(f"CREATE TEMP TABLE expected AS {query}")
        actual, expected = connection.sql("FROM actual"), connection.sql(
            "FROM expected"
        )
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        unexpected = connection.sql(
            "FROM actual EXCEPT ALL FROM expected LIMIT 5"
        ).fetchall()
        missing = connection.sql(
            "FROM expected EXCEPT ALL FROM actual LIMIT 5"
        ).fetchall()
        assert (
            not unexpected and not missing
        ), f"surplus rows: {unexpected}\nmissing rows: {missing}"


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    previous = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
