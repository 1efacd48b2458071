"""A job's output directory, with atomic commits across multiple Parquet tables.

Plain Parquet cannot be overwritten safely: an interrupted write leaves a partial table, and a
cascade could update only some of its tables. So a job writes to new directories and then creates
one small commit file (a *release*) listing each table's directories. Reading those directories as
plain Parquet yields exactly the table. An incrementally updated table is partitioned by key range,
and a change rewrites only the affected partitions.

Nothing is ever overwritten or deleted, and an output directory supports one writer at a time.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Collection, Iterator, Mapping
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from ledgerframe.session import map_concurrently
from ledgerframe.sources.database import Database, Tables
from ledgerframe.sources.files import Folder
from ledgerframe.sources.scratch import SizedCheckpoint, materialize
from ledgerframe.sources.sieve import BloomFilter, apply_lookups

_COMMITS_DIR = "_releases"
_RANGE_COLUMN = "key_range"

# Partitions are compacted once their average file count exceeds this limit.
_MAX_FILES_PER_RANGE = 16
# Delta encoding stores each number as its difference from the previous one.
_DELTA_ENCODING = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
}


@dataclass(frozen=True)
class KeyRangePartitioner:
    """Splits a table into ranges of ``width`` values of the integer SQL expression ``key``.

    Ranges are assigned round-robin to ``count`` partitions, however sparse the keys are.
    """

    key: str
    width: int = 1 << 16
    count: int = 4096

    def sql(self) -> str:
        """Return the SQL expression for a row's partition number."""
        return f"pmod(coalesce({self.key}, 0) div {self.width}, {self.count})"


# For tables that stay small.
SINGLE_PARTITION = KeyRangePartitioner("0")


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to a table."""

    rows: DataFrame
    ranges: KeyRangePartitioner = SINGLE_PARTITION


@dataclass(frozen=True)
class Upsert:
    """Replace all stored rows that match one of the non-null ``keys`` with ``rows``.

    Every row in ``rows`` must have one of those keys. A key with no replacement row is deleted.

    Set ``in_series`` if ``rows`` is already partitioned by key range and sorted within each key.
    The new rows and the retained stored rows are then written delta encoded, without a shuffle.
    """

    rows: DataFrame
    keys: DataFrame
    ranges: KeyRangePartitioner = SINGLE_PARTITION
    in_series: bool = False


@dataclass(frozen=True)
class PartitionedOverwrite:
    """Overwrite a table, partitioning on the column ``by``, which is not stored in the files."""

    rows: DataFrame
    by: str


# A plain DataFrame overwrites the whole table.
TableChange = DataFrame | PartitionedOverwrite | Append | Upsert


@dataclass(frozen=True)
class _TableManifest:
    """A table's schema, directories by partition value, and key range SQL expression, if any."""

    schema: dict[str, Any]
    folders: dict[str, str]
    ranges: str | None = None


def open_database(spark: SparkSession, path: str) -> Database | TableStore:
    """Open a database directory, or a job's output directory at its latest commit."""
    is_table_store = _COMMITS_DIR in Folder(spark, path).names()
    return TableStore(spark, path) if is_table_store else Database(spark, path)


class TableStore(Mapping[str, DataFrame]):
    """The tables published at ``path``, overlaid on the unchanged tables of ``source``.

    A job therefore sees the changes committed by earlier runs. The source can be any mapping of
    DataFrames, a database directory or another output directory. A source directory is recorded
    in the commit, so the store can be reopened from ``path`` alone.
    """

    def __init__(
        self, spark: SparkSession, path: str, source: str | Tables | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._releases = Folder(spark, f"{self.path}/{_COMMITS_DIR}")
        commit_files = [
            name for name in self._releases.names() if name.endswith(".json")
        ]
        latest_commit = (
            json.loads(self._releases.read_text(max(commit_files)))
            if commit_files
            else {}
        )
        self.release: int = latest_commit.get("release", 0)
        self.progress: dict[str, Any] = latest_commit.get("progress", {})
        self._files = {
            name: _TableManifest(**manifest)
            for name, manifest in latest_commit.get("tables", {}).items()
        }
        source = source or latest_commit.get("source") or {}
        self._source_folder = source.rstrip("/") if isinstance(source, str) else None
        if self._source_folder == self.path:
            raise ValueError(f"{path} cannot be both the source and the output")
        self._unchanged = (
            open_database(spark, source) if isinstance(source, str) else source
        )
        self._opened: dict[str, DataFrame] = {}

    def publish(self, changes: Mapping[str, TableChange], **progress: Any) -> None:
        """Apply all ``changes`` and record ``progress`` in one atomic commit.

        If any write fails, readers continue to see the previous commit.
        """
        new_manifests = map_concurrently(
            self.spark, lambda name: self._write(name, changes[name]), changes
        )
        manifests = {**self._files, **new_manifests}
        commit = {
            "release": self.release + 1,
            "source": self._source_folder,
            "progress": {**self.progress, **progress},
            "tables": {name: asdict(manifest) for name, manifest in manifests.items()},
        }
        self._releases.create_text(f"{commit['release']:012d}.json", json.dumps(commit))
        self.release, self.progress, self._files = (
            commit["release"],
            commit["progress"],
            manifests,
        )
        self._opened = {
            name: df for name, df in self._opened.items() if name not in changes
        }

    def folders(self, name: str) -> dict[str, str]:
        """Return a published table's Parquet directories, keyed by partition value."""
        return {
            partition: f"{self.path}/{relative_dir}"
            for partition, relative_dir in self._files[name].folders.items()
        }

    def path_of(self, name: str) -> str:
        """Return a single path or glob for reading a published or directory-backed source table."""
        if name not in self._files:
            return self._unchanged.path_of(name)
        return f"{self.path}/{{{','.join(self._files[name].folders.values())}}}"

    def parts(self, name: str, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions of a published table, ignoring any that do not exist."""
        paths = [
            path
            for partition, path in self.folders(name).items()
            if partition in partitions
        ]
        return self.spark.read.schema(
            StructType.fromJson(self._files[name].schema)
        ).parquet(*paths)

    def near(self, name: str, df: DataFrame) -> DataFrame:
        """Read a published table, pruned to the key range partitions that ``df`` falls into."""
        partition_sql = self._files[name].ranges
        return (
            self.parts(name, _get_affected_partitions(df, partition_sql))
            if partition_sql
            else self[name]
        )

    def lookup(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return the rows of a published table that match a key in ``keys_df``."""
        distinct_keys = materialize(keys_df.distinct())
        return self.near(name, distinct_keys.frame).join(
            distinct_keys.for_join(), keys_df.columns, "left_semi"
        )

    def snapshot(self) -> Tables:
        """Return a snapshot of the current tables that is unaffected by later commits."""
        return copy.copy(self)

    @property
    def published(self) -> list[str]:
        """The names of the tables written to this store."""
        return sorted(self._files)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._files:
            return self._unchanged[name]
        if name not in self._opened:
            self._opened[name] = self.parts(name, self._files[name].folders)
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self._files or name in self._unchanged

    def __iter__(self) -> Iterator[str]:
        return iter(sorted({*self._files, *self._unchanged}))

    def __len__(self) -> int:
        return len({*self._files, *self._unchanged})

    def _write(self, name: str, change: TableChange) -> _TableManifest:
        if isinstance(change, DataFrame):
            return self._write_whole(name, change)
        if isinstance(change, PartitionedOverwrite):
            return self._write_split(name, change, untouched={})

        partition_sql = change.ranges.sql()
        df, untouched = (
            self._merged(name, change) if name in self else (change.rows, {})
        )
        is_presorted = isinstance(change, Upsert) and change.in_series
        partitioned_df = df.withColumn(_RANGE_COLUMN, expr(partition_sql))
        if not is_presorted or self._is_scattered(name, partition_sql, untouched):
            partitioned_df = partitioned_df.hint("rebalance", _RANGE_COLUMN)
        options = _DELTA_ENCODING if is_presorted else {}
        manifest = self._write_split(
            name,
            PartitionedOverwrite(partitioned_df, _RANGE_COLUMN),
            untouched,
            **options,
        )
        return _TableManifest(manifest.schema, manifest.folders, partition_sql)

    def _is_scattered(
        self, name: str, partition_sql: str, untouched: Collection[str]
    ) -> bool:
        """Return whether the data to rewrite is partitioned differently or needs compaction."""
        manifest = self._files.get(name)
        if not manifest or manifest.ranges != partition_sql:
            return name in self
        affected_partitions = manifest.folders.keys() - untouched
        return len(
            self.parts(name, affected_partitions).inputFiles()
        ) > _MAX_FILES_PER_RANGE * len(affected_partitions)

    def _merged(
        self, name: str, change: Append | Upsert
    ) -> tuple[DataFrame, dict[str, str]]:
        """Return the merged rows of the affected partitions and the directories of the others."""
        keys = (
            materialize(change.keys.distinct()) if isinstance(change, Upsert) else None
        )
        manifest = self._files.get(name)
        if manifest and manifest.ranges == change.ranges.sql():
            affected_partitions = _get_affected_partitions(
                keys.frame if keys else change.rows, manifest.ranges
            )
            stored_df = self.parts(name, affected_partitions)
            untouched = {
                partition: manifest.folders[partition]
                for partition in manifest.folders.keys() - affected_partitions
            }
        else:
            stored_df, untouched = self[name], {}
        if keys:
            stored_df = _exclude_keys(stored_df, keys, change)
        return stored_df.unionByName(change.rows), untouched

    def _write_whole(self, name: str, df: DataFrame) -> _TableManifest:
        output_dir = self._new_folder(name)
        df.write.parquet(f"{self.path}/{output_dir}")
        return _TableManifest(df.schema.jsonValue(), {"": output_dir})

    def _write_split(
        self,
        name: str,
        overwrite: PartitionedOverwrite,
        untouched: dict[str, str],
        **options: str,
    ) -> _TableManifest:
        output_dir = self._new_folder(name)
        prefix = f"{overwrite.by}="
        overwrite.rows.write.options(**options).partitionBy(overwrite.by).parquet(
            f"{self.path}/{output_dir}"
        )
        partition_dirs = untouched | {
            entry.removeprefix(prefix): f"{output_dir}/{entry}"
            for entry in Folder(self.spark, f"{self.path}/{output_dir}").names()
            if entry.startswith(prefix)
        }
        df = overwrite.rows.drop(overwrite.by)
        if not partition_dirs:
            # An empty table still needs one file so that other readers can infer its schema.
            return self._write_whole(name, df.limit(0))
        return _TableManifest(df.schema.jsonValue(), partition_dirs)

    def _new_folder(self, name: str) -> str:
        return f"{name}/{self.release + 1:06d}-{uuid.uuid4().hex}"


def _exclude_keys(
    stored_df: DataFrame, keys: SizedCheckpoint, change: Upsert
) -> DataFrame:
    """Return the rows of ``stored_df`` that match none of the ``keys``."""
    key_columns = keys.frame.columns

    def anti_join(df: DataFrame) -> DataFrame:
        df = df.join(keys.for_join(), key_columns, "left_anti")
        if keys.is_small or not change.in_series:
            return df
        # Rebalance after the shuffle join, or every task would write a file to every partition.
        partitioned_df = df.withColumn(_RANGE_COLUMN, expr(change.ranges.sql()))
        return partitioned_df.hint("rebalance", _RANGE_COLUMN).drop(_RANGE_COLUMN)

    return apply_lookups(
        stored_df, [(BloomFilter(keys, key_columns, key_columns), anti_join)]
    ).select(stored_df.columns)


def _get_affected_partitions(df: DataFrame, partition_sql: str) -> set[str]:
    """Collect the distinct partition values of ``df``: at most ``KeyRangePartitioner.count``."""
    return {str(row[0]) for row in df.selectExpr(partition_sql).distinct().collect()}
