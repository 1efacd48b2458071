"""A database is a mapping of table names to DataFrames, here backed by a Parquet directory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerframe.sources.files import Folder
from ledgerframe.sources.schemas import SCHEMAS

Tables = Mapping[str, DataFrame]

_SUFFIX = ".parquet"


class MissingTableError(KeyError):
    """Raised when a database has no table with the given name."""


def select_tables(tables: Tables, names: Iterable[str]) -> dict[str, DataFrame]:
    """Return the subset of ``tables`` with the given names."""
    return {name: tables[name] for name in names}


def table_path(database_dir: str, name: str) -> str:
    """Return a table's path in a database directory. It may be a single file or a directory."""
    return f"{database_dir.rstrip('/')}/{name}{_SUFFIX}"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet data as the table ``name``, with its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(path)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small metadata DataFrame whose size is known to the optimizer."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


class Database(Mapping[str, DataFrame]):
    """Tables stored at ``<folder>/<name>.parquet``, each loaded lazily on first access."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._opened: dict[str, DataFrame] = {}

    @cached_property
    def _names(self) -> list[str]:
        entries = Folder(self.spark, self.folder).names()
        return sorted(
            entry.removesuffix(_SUFFIX) for entry in entries if entry.endswith(_SUFFIX)
        )

    def path_of(self, name: str) -> str:
        """Return the path that Spark reads a table from."""
        return table_path(self.folder, name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            if name not in self:
                raise MissingTableError(f"{self.folder} has no table {name!r}")
            self._opened[name] = read_table(self.spark, self.path_of(name), name)
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self._names

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)
