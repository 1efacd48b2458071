"""Detect delete requests that are undone by a later restore request."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, expr

from ledgerframe.operators.keyed import repartition_by_key, summarize
from ledgerframe.operators.requests import DELETE, RESTORE, filter_by_type
from ledgerframe.sources.scratch import materialize

# A restore within this interval after a delete of the same asset counts as an undo.
UNDO_WINDOW = timedelta(hours=168)
WINDOW_MICROS = UNDO_WINDOW // timedelta(microseconds=1)

_MICROS_PER_SECOND = 10**6
_REQUESTS_PER_TILE = 256
_TILE = ["asset_no", "slot", "delete_part", "restore_part"]
_SLOT = f"(micros div {WINDOW_MICROS})"


def get_timestamped_deletes(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the delete requests with a non-null timestamp, inner-joined to their listings."""
    return (
        _get_timestamped_requests(requests, DELETE)
        .drop("asset_no")
        .join(listings, "listing_id")
    )


def get_timestamped_restores(requests: DataFrame) -> DataFrame:
    """Return the restore requests with a non-null timestamp and ``asset_no``."""
    restores = _get_timestamped_requests(requests, RESTORE).where(
        "asset_no IS NOT NULL"
    )
    return restores.select("request_id", "asset_no", "micros")


def find_undo_pairs(deletes: DataFrame, restores: DataFrame) -> DataFrame:
    """Pair each delete with every restore of its asset that follows within ``UNDO_WINDOW``.

    This range join uses window-sized time buckets (``slot``), so a delete is compared only with
    restores in the same or next bucket rather than the asset's full history. A skewed bucket can
    produce far more pairs than input rows, so both sides are salted to split it into tiles
    (blocks of deletes by restores) that are distributed across tasks.
    """
    bucketed_deletes = deletes.selectExpr(
        "request_id AS delete_id",
        "asset_no",
        "physical",
        "micros AS deleted",
        f"explode(array({_SLOT}, {_SLOT} + 1)) AS slot",
    )
    bucketed_restores = restores.selectExpr(
        "request_id AS restore_id", "asset_no", "micros AS restored", f"{_SLOT} AS slot"
    )
    grouped = bucketed_deletes.unionByName(
        bucketed_restores, allowMissingColumns=True
    ).groupBy("asset_no", "slot")
    salt_counts = (
        ceil(count(f"{side}_id") / _REQUESTS_PER_TILE).alias(f"{side}_parts")
        for side in ("delete", "restore")
    )
    skewed_buckets = materialize(
        grouped.agg(*salt_counts).where("delete_parts > 1 OR restore_parts > 1")
    ).for_join()

    def partition_by_tile(requests: DataFrame, side: str, other_side: str) -> DataFrame:
        with_salt_counts = requests.join(skewed_buckets, ["asset_no", "slot"], "left")
        salted = with_salt_counts.where(
            f"{other_side}_parts IS DISTINCT FROM 0"
        ).selectExpr(
            *requests.columns,
            f"pmod(xxhash64({side}_id), coalesce({side}_parts, 1)) AS {side}_part",
            f"explode(sequence(0L, coalesce({other_side}_parts, 1) - 1)) AS {other_side}_part",
        )
        return repartition_by_key(salted, *_TILE)

    return (
        partition_by_tile(bucketed_deletes, "delete", "restore")
        .join(partition_by_tile(bucketed_restores, "restore", "delete"), _TILE)
        .where(f"restored - deleted BETWEEN 1 AND {WINDOW_MICROS}")
        .selectExpr(
            "delete_id",
            "restore_id",
            "asset_no",
            "physical",
            f"(restored - deleted) div {_MICROS_PER_SECOND} AS seconds_between",
        )
    )


def flag_undone(deletes: DataFrame, restores: DataFrame) -> DataFrame:
    """Add an ``undone`` flag that is true for deletes :func:`find_undo_pairs` would match.

    Avoids generating the pairs by checking only the last restore in the delete's time bucket and
    the first restore in the next bucket.
    """
    bucketed_restores = restores.selectExpr(
        "asset_no",
        f"stack(2, {_SLOT}, micros, NULL, {_SLOT} - 1, NULL, micros) AS (slot, own, following)",
    )
    bounds = summarize(
        bucketed_restores,
        ["asset_no", "slot"],
        F.max("own").alias("last"),
        F.min("following").alias("next"),
    )
    undone = f"(last > micros OR next - micros <= {WINDOW_MICROS}) IS TRUE AS undone"
    bucketed_deletes = deletes.withColumn("slot", expr(_SLOT))
    return bucketed_deletes.join(bounds, ["asset_no", "slot"], "left").selectExpr(
        *deletes.columns, undone
    )


def _get_timestamped_requests(requests: DataFrame, request_type: str) -> DataFrame:
    """Return timestamped requests of one type, adding the time-zone-independent ``micros``."""
    micros = expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ'0001-01-01 00:00:00', requested_at)"
    )
    timestamped = filter_by_type(requests, request_type).where(
        "requested_at IS NOT NULL"
    )
    return timestamped.withColumn("micros", micros)
