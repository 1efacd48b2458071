"""Read a file feed as a stream and commit each micro-batch's changes exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerframe.sources.schemas import SCHEMAS
from ledgerframe.sources.scratch import StagingArea
from ledgerframe.sources.store import (
    Append,
    TableChange,
    KeyRangePartitioner,
    TableStore,
)

BYTES_PER_BATCH = 64 * 2**30

_IDS_PER_RANGE = 1 << 20

# Converts a micro-batch into table changes, optionally staging intermediate results.
BatchHandler = Callable[[DataFrame, StagingArea], Mapping[str, TableChange]]


@dataclass(frozen=True)
class FileFeed:
    """A streaming source of Parquet files.

    Attributes:
        path: a directory, a single file, or a glob that ends in ``{one,other}``.
        files_per_batch: maximum number of files per micro-batch; by default, a backlog is
            processed in batches of about ``BYTES_PER_BATCH``.
        poll_interval: trigger interval, such as ``"1 minute"``; if unset, the stream stops after
            processing all available data.
    """

    path: str
    files_per_batch: int | None = None
    poll_interval: str | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the feed as a streaming DataFrame with the declared schema of ``table``."""
        reader = spark.readStream.schema(SCHEMAS[table])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        if self.path.endswith("}"):
            return reader.parquet(self.path)
        # The file source only accepts a single file if its path is written as a glob.
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{name}}}")


def publish_batches(
    stream_df: DataFrame,
    feed: FileFeed,
    store: TableStore,
    stream_name: str,
    handler: BatchHandler,
    message_id: str | None = None,
) -> StreamingQuery:
    """Start a query that commits ``handler``'s changes for each micro-batch of ``stream_df``.

    The batch ID is committed atomically with the changes, so an already committed batch that
    Spark replays after a restart is skipped. If a ``message_id`` column is given, messages are
    also deduplicated, so ``handler`` sees each only once, however often the feed redelivers it.
    """
    progress_key = f"{stream_name}_batch"
    seen_ids_table = f"{stream_name}_seen_ids"

    def build_changes(
        batch_df: DataFrame, staging: StagingArea
    ) -> Mapping[str, TableChange]:
        if message_id is None:
            return handler(staging.keep(batch_df), staging)
        messages_df = staging.keep(batch_df.distinct())
        if seen_ids_table in store:
            seen_ids_df = store.lookup(seen_ids_table, messages_df.select(message_id))
            messages_df = staging.keep(
                messages_df.join(seen_ids_df, message_id, "left_anti")
            )
        new_ids = Append(
            messages_df.select(message_id),
            KeyRangePartitioner(message_id, _IDS_PER_RANGE),
        )
        return {**handler(messages_df, staging), seen_ids_table: new_ids}

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.progress.get(progress_key, -1):
            with StagingArea(store.spark) as staging:
                store.publish(
                    build_changes(batch_df, staging), **{progress_key: batch_id}
                )

    writer = stream_df.writeStream.foreachBatch(commit_batch)
    writer = writer.option("checkpointLocation", f"{store.path}/_streams/{stream_name}")
    if feed.poll_interval:
        return writer.trigger(processingTime=feed.poll_interval).start()
    return writer.trigger(availableNow=True).start()
