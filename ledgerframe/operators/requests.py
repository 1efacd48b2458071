"""Work request queue operators. String comparisons are case-, accent- and whitespace-sensitive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from ledgerframe.functions.audit import AuditContext
from ledgerframe.operators.cascade.cascades import (
    CascadeResult,
    cascade_purge,
    cascade_restore,
    cascade_soft_delete,
)
from ledgerframe.operators.cascade.diagnostics import propagate_max_order
from ledgerframe.operators.catalog.schema import ForeignKey
from ledgerframe.operators.keyed import flag_matches, summarize, union_all
from ledgerframe.operators.shares.repair import compute_share_residuals
from ledgerframe.sources.database import Tables
from ledgerframe.sources.schemas import AUDITED_TABLES
from ledgerframe.sources.scratch import materialize

# Values of request_type.
DELETE = "DELETE"
RESTORE = "RESTORE"
REPAIR = "REPAIR"

# Delete modes stored in the `physical` column: hard delete (purge) or soft delete.
PHYSICAL = "SI"
LOGICAL = "NO"
DELETE_MODES = (PHYSICAL, LOGICAL)


def filter_by_type(requests: DataFrame, request_type: str) -> DataFrame:
    """Return the requests that match ``request_type`` exactly."""
    return requests.where(col("request_type") == request_type)


def get_delete_targets(requests: DataFrame, *modes: str) -> DataFrame:
    """Return the ``listing_id`` of each delete request, optionally filtered by ``modes``."""
    deletes = filter_by_type(requests, DELETE)
    return (deletes.where(col("physical").isin(*modes)) if modes else deletes).select(
        "listing_id"
    )


def get_restore_targets(requests: DataFrame) -> DataFrame:
    """Return the ``asset_no`` of each restore request."""
    return filter_by_type(requests, RESTORE).select("asset_no")


def get_repair_targets(requests: DataFrame) -> DataFrame:
    """Return the ``expense_no`` of each share repair request."""
    return filter_by_type(requests, REPAIR).select("expense_no")


def requested_soft_delete(
    requests: DataFrame,
    tables: Tables,
    foreign_keys: Sequence[ForeignKey],
    audit: AuditContext,
) -> CascadeResult:
    """Cascade a soft delete from the listings targeted by ``LOGICAL`` delete requests."""
    seed = get_delete_targets(requests, LOGICAL)
    return cascade_soft_delete(tables, foreign_keys, "listings", seed, audit)


def requested_purge(
    requests: DataFrame,
    tables: Tables,
    foreign_keys: Sequence[ForeignKey],
    audit: AuditContext,
) -> CascadeResult:
    """Cascade a purge from the listings targeted by ``PHYSICAL`` delete requests."""
    seed = get_delete_targets(requests, PHYSICAL)
    return cascade_purge(
        tables, foreign_keys, "listings", seed, audit, swept=AUDITED_TABLES
    )


def requested_restore(
    requests: DataFrame,
    tables: Tables,
    foreign_keys: Sequence[ForeignKey],
    audit: AuditContext,
) -> CascadeResult:
    """Cascade a restore from all assets that share a property with a requested asset."""
    seed = get_restore_targets(requests)
    return cascade_restore(
        tables, foreign_keys, "assets", seed, audit, match_on="property_id"
    )


def validate_request() -> Column:
    """Return a column with ``BAD_TYPE`` or ``BAD_MODE`` for malformed requests, otherwise null."""
    return expr(f"""
        CASE
            WHEN (request_type IN {(DELETE, RESTORE, REPAIR)}) IS NOT TRUE THEN 'BAD_TYPE'
            WHEN request_type = '{DELETE}' AND (physical IN {DELETE_MODES}) IS NOT TRUE
                THEN 'BAD_MODE'
        END""")


def request_kind() -> Column:
    """Classify a request as ``SOFT``, ``PURGE``, ``RESTORE``, ``REPAIR`` or ``INVALID``."""
    return (
        when(validate_request().isNotNull(), "INVALID")
        .when(col("request_type") != DELETE, col("request_type"))
        .when(col("physical") == PHYSICAL, "PURGE")
        .otherwise("SOFT")
    )


def malformed_requests(requests: DataFrame) -> DataFrame:
    """Return the distinct requests with an invalid type or mode, adding a ``reason`` column."""
    return (
        requests.withColumn("reason", validate_request())
        .where("reason IS NOT NULL")
        .distinct()
    )


def triage_requests(requests: DataFrame, tables: Tables) -> DataFrame:
    """Classify each request independently as malformed, ``NO_TARGET``, ``NO_EFFECT`` or ``READY``.

    ``targets`` is the number of rows the request matches.
    """
    assets = tables["assets"]
    restorable = assets.where("deleted = 1").select("property_id")
    unbalanced = (
        compute_share_residuals(tables["expense_shares"])
        .where("residual <> 0")
        .select("expense_id")
    )
    candidates = {
        DELETE: (
            "listing_id",
            tables["listings"].withColumn("has_work", expr("deleted <=> 0")),
        ),
        RESTORE: ("asset_no", flag_matches(assets, restorable, "has_work")),
        REPAIR: (
            "expense_no",
            flag_matches(tables["expenses"], unbalanced, "has_work"),
        ),
    }
    target_rows = union_all(
        df.selectExpr(
            f"'{request_type}' AS request_type", f"{column} AS target", "has_work"
        )
        for request_type, (column, df) in candidates.items()
    )
    join_key = ["request_type", "target"]
    target_stats = summarize(
        target_rows,
        join_key,
        count("*").alias("targets"),
        F.max("has_work").alias("has_work"),
    )

    cases = " ".join(
        f"WHEN '{name}' THEN {column}" for name, (column, _) in candidates.items()
    )
    target = expr(f"CASE request_type {cases} END AS target")
    validated = requests.select(
        "request_id", "request_type", target, validate_request().alias("fault")
    )
    return (
        validated.distinct()
        .join(target_stats, join_key, "left")
        .selectExpr(
            "request_id",
            """CASE WHEN fault IS NOT NULL THEN fault WHEN targets IS NULL THEN 'NO_TARGET'
                    WHEN has_work THEN 'READY' ELSE 'NO_EFFECT' END AS verdict""",
            "coalesce(targets, 0) AS targets",
        )
    )


def replay_requests(
    requests: DataFrame, tables: Tables, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return the latest soft delete or restore request for each affected row of ``tables``.

    A delete cascades from its listing, and a restore from all assets of its asset's property.
    Requests are not applied sequentially: overlapping cascades are resolved by last-write-wins.
    """
    deleted = (col("request_type") == DELETE).cast("int").alias("deleted")
    sort_key = struct("requested_at", "request_id", deleted, "requested_by")
    latest = F.max("order").alias("order")
    with_sort_key = requests.withColumn("order", sort_key)
    deletes = filter_by_type(with_sort_key, DELETE).where(col("physical") == LOGICAL)
    restores = summarize(filter_by_type(with_sort_key, RESTORE), ["asset_no"], latest)
    latest_by_table = {
        "listings": deletes.groupBy("listing_id").agg(latest),
        "assets": tables["assets"]
        .join(restores, "asset_no")
        .groupBy("property_id")
        .agg(latest),
    }
    materialized = {
        name: materialize(df).for_join() for name, df in latest_by_table.items()
    }
    return propagate_max_order(tables, foreign_keys, materialized).select(
        "table_name",
        "row_id",
        "order.request_id",
        "order.deleted",
        "order.requested_by",
        "order.requested_at",
    )
