"""Rebalance each group to its expected total by adding the residual to the smallest share.

Groups can be heavily skewed, so this module avoids window functions. Groups are reduced by
partial aggregation and the few rows to update are joined back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
)
from pyspark.sql.types import DataType, DecimalType

from ledgerframe.operators.keyed import repeat_rows, summarize
from ledgerframe.operators.slices import SkewAwarePartitioning
from ledgerframe.sources.scratch import materialize
from ledgerframe.sources.sieve import BloomFilter, apply_lookups

# A residual can be far larger than any single share, so decimals are widened to this precision.
_REPAIRED_PRECISION = 20


@dataclass(frozen=True)
class ShareLayout:
    """Column mapping for a shares table and the expected total for each group."""

    group: str = "expense_id"
    member: str = "asset_id"
    share: str = "share_pct"
    version: str | None = "row_version"
    total: int = 100

    @property
    def key(self) -> tuple[str, str]:
        """The composite key of a share. Uniqueness is expected but not guaranteed."""
        return self.group, self.member

    def share_or_zero(self, shares: DataFrame) -> Column:
        """Return the share column with nulls coalesced to 0 for comparison and repair."""
        return coalesce(self.share, lit(0).cast(shares.schema[self.share].dataType))

    def repaired_type(self, shares: DataFrame) -> DataType:
        """Return a data type wide enough for a share plus any residual."""
        share_type = shares.schema[self.share].dataType
        if isinstance(share_type, DecimalType):
            return DecimalType(
                max(share_type.precision, _REPAIRED_PRECISION), share_type.scale
            )
        return share_type


EXPENSE_SHARES = ShareLayout()


def compute_share_residuals(
    shares: DataFrame, layout: ShareLayout = EXPENSE_SHARES
) -> DataFrame:
    """Return each group's row count, null count and ``residual`` (null if all shares are null)."""
    return shares.groupBy(layout.group).agg(
        count("*").alias("share_rows"),
        count_if(col(layout.share).isNull()).alias("null_shares"),
        _build_residual_column(shares, layout, col(layout.share)),
    )


def find_smallest_shares(
    shares: DataFrame, layout: ShareLayout = EXPENSE_SHARES
) -> DataFrame:
    """Return each group's ``smallest_pct``, the lowest member with it, and its ``tied_rows``."""
    value_counts = shares.groupBy(
        layout.group, layout.share_or_zero(shares).alias("smallest_pct")
    ).agg(F.min(layout.member).alias(layout.member), count("*").alias("tied_rows"))
    smallest = F.min(struct("smallest_pct", layout.member, "tied_rows")).alias(
        "smallest"
    )
    return (
        value_counts.groupBy(layout.group)
        .agg(smallest)
        .select(layout.group, "smallest.*")
    )


def count_removed_shares(
    before: DataFrame, after: DataFrame, layout: ShareLayout = EXPENSE_SHARES
) -> DataFrame:
    """Return the groups whose row count decreased, with the difference as ``lost_rows``."""
    deltas = before.selectExpr(layout.group, "1 AS sign").union(
        after.selectExpr(layout.group, "-1")
    )
    return (
        deltas.groupBy(layout.group)
        .agg(F.sum("sign").alias("lost_rows"))
        .where("lost_rows > 0")
    )


def preview_repairs(
    shares: DataFrame, layout: ShareLayout = EXPENSE_SHARES
) -> DataFrame:
    """Preview the change :func:`rebalance_shares` would make to each unbalanced group.

    ``out_of_range`` flags repaired shares that would fall below 0 or exceed the total.
    """
    smallest = F.min(
        struct(layout.share_or_zero(shares).alias("old_pct"), layout.member)
    )
    residual = _build_residual_column(shares, layout, col(layout.share))
    groups = summarize(shares, [layout.group], residual, smallest.alias("smallest"))
    new_pct = expr("smallest.old_pct + residual").cast(layout.repaired_type(shares))
    return groups.where("residual <> 0").select(
        layout.group,
        f"smallest.{layout.member}",
        "residual",
        "smallest.old_pct",
        new_pct.alias("new_pct"),
        (~new_pct.between(0, layout.total)).alias("out_of_range"),
    )


def rebalance_shares(
    shares: DataFrame,
    target_groups: DataFrame | None = None,
    layout: ShareLayout = EXPENSE_SHARES,
) -> DataFrame:
    """Rebalance ``target_groups`` (default: all) and return every row with a ``changed`` flag.

    In each unbalanced group, exactly one row receives the full residual, unclamped, and has its
    version incremented. The smallest share is selected, with ties broken by lowest member and
    version. If that row has exact duplicates, only one copy is updated. Groups whose shares are
    all null are left unchanged.
    """
    repairs = materialize(_find_rows_to_repair(shares, target_groups, layout))
    target_rows = repairs.frame.select("_row.*", "_copies", "residual")

    # Compare full rows with array_contains: a plain equality would become part of the join key.
    conditions = [col(name).eqNullSafe(col("_row")[name]) for name in layout.key]
    conditions.append(array_contains(array("_row"), struct(*shares.columns)))
    bloom_filter = BloomFilter(
        repairs, [col("_row")[name] for name in layout.key], layout.key
    )
    replaced = repairs.for_join().select("_row")
    unchanged = apply_lookups(
        shares, [(bloom_filter, lambda df: df.join(replaced, conditions, "left_anti"))]
    )
    duplicates = repeat_rows(target_rows, col("_copies") - 1, layout.group).select(
        shares.columns
    )

    new_values = {layout.share: layout.share_or_zero(shares) + col("residual")}
    if layout.version:
        new_values[layout.version] = col(layout.version) + 1
    repaired = target_rows.withColumns(new_values).select(shares.columns)

    return (
        unchanged.union(duplicates)
        .withColumn("changed", lit(False))
        .union(repaired.withColumn("changed", lit(True)))
        .withColumn(layout.share, col(layout.share).cast(layout.repaired_type(shares)))
    )


def _build_residual_column(
    shares: DataFrame, layout: ShareLayout, contribution: Column
) -> Column:
    residual = layout.total - F.sum(contribution)
    return residual.cast(layout.repaired_type(shares)).alias("residual")


def _find_rows_to_repair(
    shares: DataFrame, target_groups: DataFrame | None, layout: ShareLayout
) -> DataFrame:
    """Return each unbalanced group's ``_row`` to update, its ``_copies`` count and the residual."""
    key, df = [layout.group], shares
    target_keys = (
        None
        if target_groups is None
        else materialize(target_groups.select(key).distinct())
    )
    if target_keys and target_keys.is_small:
        df = shares.join(target_keys.for_join(), key, "left_semi")
    elif target_keys:
        # Defer the exact join until after aggregation, when even the largest group is one row.
        df = BloomFilter(target_keys, key, key).candidates(shares)
    partitioning = SkewAwarePartitioning(shares, key)
    other_columns = [name for name in shares.columns if name != layout.group]
    grouped = partitioning.cut(df, *other_columns).groupBy(
        *partitioning.columns, *other_columns
    )
    distinct_rows = grouped.agg(count("*").alias("_copies"))
    tie_breakers = [
        name for name in (layout.member, layout.version, layout.share) if name
    ]
    row = struct(*shares.columns).alias("_row")
    candidate = struct(layout.share_or_zero(shares), *tie_breakers, row, "_copies")
    residual = _build_residual_column(
        shares, layout, col(layout.share) * col("_copies")
    )
    groups = distinct_rows.groupBy(layout.group).agg(
        residual, F.min(candidate).alias("smallest")
    )
    if target_keys and not target_keys.is_small:
        groups = groups.join(target_keys.frame, key, "left_semi")
    return groups.where("residual <> 0").select(
        "smallest._row", "smallest._copies", "residual"
    )
