"""Streaming jobs for the work request queue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from ledgerframe.functions.audit import AuditContext
from ledgerframe.jobs.cascades import cascade_keys
from ledgerframe.operators import requests, undo
from ledgerframe.operators.cascade.cascades import CHANGED, FLAGS, cascade_soft_delete
from ledgerframe.operators.cascade.descent import LinkCache
from ledgerframe.sources.scratch import StagingArea
from ledgerframe.sources.store import (
    Append,
    TableChange,
    KeyRangePartitioner,
    TableStore,
    Upsert,
)
from ledgerframe.streaming.increments import add_to_totals, get_matching_stored_rows
from ledgerframe.streaming.runner import FileFeed, publish_batches

# Tables maintained by these streams.
BAD_DELETES = "bad_delete_requests"
DAILY_ACTIVITY = "daily_activity"
DAILY_REQUESTERS = "daily_requesters"
SEEN_DELETES = "seen_deletes"
SEEN_RESTORES = "seen_restores"
UNDONE_DELETES = "undone_deletes"

# Tables whose ID is known to be unique, so a batch only has to rewrite the affected partitions.
_ID_COLUMNS = {"listings": "listing_id", "assets": "asset_id", "expenses": "expense_id"}

_DAY_PARTITIONER = KeyRangePartitioner("unix_date(request_day)", width=28)
_TIME_PARTITIONER = KeyRangePartitioner("micros", width=4 * undo.WINDOW_MICROS)


def apply_soft_deletes(
    store: TableStore, feed: FileFeed, owner: str, audit: AuditContext
) -> StreamingQuery:
    """Cascade each batch of soft delete requests, committing all changed tables atomically.

    The first batch with seed rows also fully propagates existing soft deletes, so later batches
    cascade only from their own seeds. Soft deletes never change keys, so the foreign key links
    between rows are built once for the whole stream.
    """
    foreign_keys = cascade_keys(store, owner, "listings").followed
    link_cache, existing_deletes_propagated = LinkCache(StagingArea(store.spark)), False

    def build_table_change(
        name: str, flagged_df: DataFrame, staging: StagingArea
    ) -> TableChange:
        if name not in _ID_COLUMNS or name not in store.published:
            return flagged_df.drop(*FLAGS)
        changed_df = staging.keep(flagged_df.where(CHANGED).drop(*FLAGS))
        return Upsert(
            changed_df,
            changed_df.select(_ID_COLUMNS[name]),
            KeyRangePartitioner(_ID_COLUMNS[name]),
        )

    def process_batch(
        batch_df: DataFrame, staging: StagingArea
    ) -> dict[str, TableChange]:
        nonlocal existing_deletes_propagated
        seed = requests.get_delete_targets(batch_df, requests.LOGICAL)
        cascade = cascade_soft_delete(
            store,
            foreign_keys,
            "listings",
            seed,
            audit,
            not existing_deletes_propagated,
            link_cache,
        )
        existing_deletes_propagated |= bool(cascade.flagged)
        changes = {
            name: build_table_change(name, flagged_df, staging)
            for name, flagged_df in cascade.flagged.items()
        }
        malformed_df = requests.malformed_requests(batch_df)
        changes[BAD_DELETES] = Upsert(
            malformed_df,
            malformed_df.select("request_id"),
            KeyRangePartitioner("request_id"),
        )
        return changes

    deletes_df = requests.filter_by_type(
        feed.read(store.spark, "work_requests"), requests.DELETE
    )
    return publish_batches(deletes_df, feed, store, "soft_deletes", process_batch)


def count_activity(store: TableStore, feed: FileFeed) -> StreamingQuery:
    """Maintain counts of requests, late requests and distinct requesters per day and request kind.

    A request is late if it arrived more than a day after it was made. It still counts on the
    day it was made.
    """
    group_columns = ["request_day", "request_kind"]

    def process_batch(
        batch_df: DataFrame, staging: StagingArea
    ) -> dict[str, TableChange]:
        requesters_df = (
            batch_df.where("requested_by IS NOT NULL")
            .drop("request_id", "late")
            .distinct()
        )
        stored_requesters_df = get_matching_stored_rows(
            store, DAILY_REQUESTERS, requesters_df, requesters_df.columns
        )
        new_requesters_df = staging.keep(
            requesters_df.join(stored_requesters_df, requesters_df.columns, "left_anti")
        )
        deltas_df = batch_df.selectExpr(
            *group_columns,
            "1L AS requests",
            "if(late, 1L, 0L) AS late_requests",
            "0L AS requesters",
        ).union(new_requesters_df.selectExpr(*group_columns, "0L", "0L", "1L"))
        totals_df = add_to_totals(store, DAILY_ACTIVITY, deltas_df, group_columns)
        return {
            DAILY_REQUESTERS: Append(new_requesters_df, _DAY_PARTITIONER),
            DAILY_ACTIVITY: Upsert(totals_df, batch_df.select(group_columns)),
        }

    requests_df = feed.read(store.spark, "work_requests")
    activity_df = requests_df.where("requested_at IS NOT NULL").select(
        "request_id",
        col("requested_at").cast("date").alias("request_day"),
        requests.request_kind().alias("request_kind"),
        "requested_by",
        expr("received_at > requested_at + INTERVAL 24 HOURS AS late"),
    )
    return publish_batches(
        activity_df, feed, store, DAILY_ACTIVITY, process_batch, message_id="request_id"
    )


def pair_undone_deletes(store: TableStore, feed: FileFeed) -> StreamingQuery:
    """Append each pair of a delete and a restore that undoes it, regardless of arrival order."""
    listings_df = (
        store["listings"].select("listing_id", "asset_no").where("asset_no IS NOT NULL")
    )

    def read_window_partitions(
        table: str, events_df: DataFrame, direction: int
    ) -> DataFrame:
        """Read stored requests from the partitions overlapping the undo windows of ``events_df``."""
        window_bounds_sql = f"explode(array(micros, micros + {direction * undo.WINDOW_MICROS})) AS micros"
        return store.near(table, events_df.selectExpr(window_bounds_sql))

    def process_batch(
        batch_df: DataFrame, staging: StagingArea
    ) -> dict[str, TableChange]:
        timestamped_deletes_df = undo.get_timestamped_deletes(batch_df, listings_df)
        deletes_df = staging.keep(
            timestamped_deletes_df.select(
                "request_id", "asset_no", "physical", "micros"
            )
        )
        restores_df = undo.get_timestamped_restores(batch_df)
        pairs_df = undo.find_undo_pairs(deletes_df, restores_df)
        if UNDONE_DELETES in store:
            pairs_df = pairs_df.union(
                undo.find_undo_pairs(
                    deletes_df, read_window_partitions(SEEN_RESTORES, deletes_df, 1)
                )
            )
            pairs_df = pairs_df.union(
                undo.find_undo_pairs(
                    read_window_partitions(SEEN_DELETES, restores_df, -1), restores_df
                )
            )
        return {
            SEEN_DELETES: Append(deletes_df, _TIME_PARTITIONER),
            SEEN_RESTORES: Append(restores_df, _TIME_PARTITIONER),
            UNDONE_DELETES: Append(
                staging.keep(pairs_df), KeyRangePartitioner("delete_id")
            ),
        }

    requests_df = feed.read(store.spark, "work_requests")
    deletes_and_restores_df = requests_df.where(
        col("request_type").isin(requests.DELETE, requests.RESTORE)
    )
    return publish_batches(
        deletes_and_restores_df,
        feed,
        store,
        UNDONE_DELETES,
        process_batch,
        message_id="request_id",
    )
