"""Checkpointing and staging of intermediate results in the cluster's shared checkpoint directory.

No data is stored only on an executor, so results with truncated lineage survive executor loss.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from ledgerframe.session import get_broadcast_threshold, get_shuffle_partitions
from ledgerframe.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_WORD_BYTES = 8
_checkpoint_root_lock = threading.Lock()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    removed on exit.
    """
    sc = spark.sparkContext
    with _checkpoint_root_lock:
        if sc.getCheckpointDir() is None:
            shared_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if not shared_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(shared_dir or _get_local_temp_dir().name)
        return sc.getCheckpointDir()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="ledgerframe-", ignore_cleanup_errors=True
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared checkpoint directory."""
    return f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class SizedCheckpoint:
    """A checkpointed DataFrame with measured upper bounds on its row count and size in bytes."""

    frame: DataFrame
    rows: int
    size: int

    @cached_property
    def is_small(self) -> bool:
        """Whether the measured size is within the session's broadcast threshold."""
        return self.size <= get_broadcast_threshold(self.frame.sparkSession)

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if small, or as is for a shuffle join."""
        return broadcast(self.frame) if self.is_small else self.frame

    def summary_for_join(self, summary_df: DataFrame) -> DataFrame:
        """Broadcast ``summary_df`` if this checkpoint, which must bound its size, is small."""
        return broadcast(summary_df) if self.is_small else summary_df

    def part(self, condition: Column) -> SizedCheckpoint:
        """Filter by ``condition``, measuring the result again if this checkpoint is large."""
        filtered_df = self.frame.where(condition)
        return (
            replace(self, frame=filtered_df)
            if self.is_small
            else materialize(filtered_df)
        )

    def union(self, other: SizedCheckpoint) -> SizedCheckpoint:
        """Union with ``other``, which must have the same columns in the same order."""
        frame = self.frame.union(other.frame)
        return SizedCheckpoint(frame, self.rows + other.rows, self.size + other.size)


def materialize(frame: DataFrame) -> SizedCheckpoint:
    """Write ``frame`` to a reliable checkpoint, collecting row count and size in the same pass."""
    get_checkpoint_root(frame.sparkSession)
    # Read the metrics from the query plan: after using an Observation, Spark 4.1 can no longer
    # serialize the session, which also breaks serialization of trained models.
    metric_exprs = expr("count(*)"), expr(
        f"coalesce(sum({_row_size_sql(frame.schema)}), 0)"
    )
    observed_df = frame.observe("measured", *metric_exprs)
    checkpointed_df = observed_df.checkpoint()
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("measured")
    return SizedCheckpoint(
        checkpointed_df, rows=metrics.getLong(0), size=metrics.getLong(1)
    )


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Prepare a join input that is often, but not always, small enough to broadcast.

    The optimizer cannot estimate filter selectivity and would shuffle the large side before
    learning the actual size. So ``frame`` is measured first, unless its estimate is already small.
    """
    if _estimate_size_bytes(frame) <= get_broadcast_threshold(frame.sparkSession):
        return frame
    return materialize(frame).for_join()


def fits_broadcast(stored_df: DataFrame) -> bool:
    """Return whether a file-backed DataFrame is within the session's broadcast threshold.

    Large files are ruled out without a scan. Small ones may be highly compressed, so their rows
    are measured.
    """
    threshold = get_broadcast_threshold(stored_df.sparkSession)
    size_sql = f"coalesce(sum({_row_size_sql(stored_df.schema)}), 0)"
    return (
        _estimate_size_bytes(stored_df) <= threshold
        and stored_df.selectExpr(size_sql).first()[0] <= threshold
    )


def _estimate_size_bytes(frame: DataFrame) -> int:
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _row_size_sql(schema: StructType, prefix: str = "") -> str:
    """Build SQL estimating a row's in-memory bytes: a word per field plus variable-length data."""
    terms = [f"{_WORD_BYTES * (len(schema) + 1)}L"]
    for field in schema:
        quoted_name = f"{prefix}`{field.name.replace('`', '``')}`"
        if isinstance(field.dataType, StructType):
            terms.append(_row_size_sql(field.dataType, f"{quoted_name}."))
        elif isinstance(field.dataType, StringType | BinaryType):
            terms.append(f"coalesce(octet_length({quoted_name}), 0)")
        elif isinstance(field.dataType, ArrayType | MapType):
            terms.append(
                f"{_WORD_BYTES}L * coalesce(octet_length(to_json({quoted_name})), 0)"
            )
    return " + ".join(terms)


class StagingArea:
    """Context manager that stages repeatedly scanned data as Parquet and deletes it on exit.

    Unlike a checkpoint, Parquet supports column pruning and gives the optimizer an accurate size.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = TemporaryFolder(spark, get_checkpoint_root(spark))
        self._laid_out: list[DataFrame] = []

    def __enter__(self) -> StagingArea:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        for frame in self._laid_out:
            frame.unpersist()
        self._folder.discard()

    def keep(self, frame: DataFrame) -> DataFrame:
        """Stage ``frame`` as Parquet and return a DataFrame that reads the staged copy."""
        path = f"{self._folder.path}/{uuid.uuid4().hex}"
        frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)

    def lay_out(self, stored_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Repartition and sort once, so later joins on ``join_keys`` shuffle only the other side.

        The result is cached on the executors. Lost partitions are recomputed from ``stored_df``.
        """
        partitioned_df = stored_df.repartition(
            get_shuffle_partitions(self.spark), *join_keys
        )
        cached_df = partitioned_df.sortWithinPartitions(*join_keys).persist()
        self._laid_out.append(cached_df)
        # Spark only uses a cached table's partitioning and sort order once it is materialized.
        cached_df.count()
        return cached_df
