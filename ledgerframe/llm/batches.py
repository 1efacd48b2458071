"""Utilities for running Python on Arrow batches with bounded memory, plus array helpers.

Each batch is copied several times outside the JVM heap. Unless the session sets an Arrow batch
size explicitly, using this module lowers it from Spark's 64 MB default to ``BATCH_BYTES``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

BATCH_BYTES = 15 << 20
SLICE_BYTES = 2 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_OUTPUT_BATCH_ROWS = 1024


def slices(batch: pa.Array | pa.RecordBatch, max_bytes: int = SLICE_BYTES) -> Iterator:
    """Yield consecutive slices of ``batch``, each at most ``max_bytes`` or a single row."""
    if batch.nbytes > max_bytes and len(batch) > 1:
        midpoint = len(batch) // 2
        yield from slices(batch.slice(0, midpoint), max_bytes)
        yield from slices(batch.slice(midpoint), max_bytes)
    elif len(batch):
        yield batch


def apply_batched(
    func: Callable[[pa.Array], Sequence | pa.Array],
    column: Column,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of ``column`` as an Arrow UDF with DDL type ``return_type``."""
    _set_default_batch_limit(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slices(batch, slice_bytes):
                yield pa.array(func(batch_slice), arrow_type)
        # Workers are reused, so release memory to avoid carrying peak usage into the next stage.
        pa.default_memory_pool().release_unused()

    # Marked nondeterministic only to stop the optimizer from duplicating the UDF call in every
    # filter on its result.
    return arrow_udf(process_batches, spark_type).asNondeterministic()(column)


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``transform`` as tuples, preserving their order."""
    _set_default_batch_limit(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for batch_slice in slices(batch):
                yield from zip(*(column.to_pylist() for column in batch_slice.columns))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(transform(iter_rows(batches)), _OUTPUT_BATCH_ROWS):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def chunks(items: Iterable, size: int) -> Iterator[list]:
    """Yield consecutive lists of at most ``size`` items."""
    iterator = iter(items)
    while chunk := list(islice(iterator, size)):
        yield chunk


def strings(texts: pa.Array) -> list[str | None]:
    """Convert to Python strings, replacing invalid UTF-8 (which Spark allows) with U+FFFD."""
    encoded = texts.cast(pa.binary()).to_pylist()
    return [None if text is None else text.decode(errors="replace") for text in encoded]


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def positions_in_runs(is_run_start: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position in its run, given a mask of run starts."""
    index = np.arange(len(is_run_start))
    return index - np.maximum.accumulate(np.where(is_run_start, index, 0))


def flag_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first value and every value that differs from its predecessor."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def _set_default_batch_limit(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
