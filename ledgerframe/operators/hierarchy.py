"""Operators for parent-child tables, in which each row has a unique id and references one parent.

Ancestors are traversed by pointer jumping: every pass joins each unfinished path with the path that
continues it, doubling its length. A depth of a million takes twenty passes, and no pass holds more
than one row per node. The transitive closure is never materialized. The task count scales with the
node count, and the descendants of a skewed node are distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from ledgerframe.operators.keyed import union_all
from ledgerframe.operators.slices import SkewAwarePartitioning
from ledgerframe.sources.scratch import StagingArea, materialize

TOP = "TOP"
DANGLING = "DANGLING"
CYCLE = "CYCLE"

_IS_TERMINATED = f"ending IN ('{TOP}', '{DANGLING}')"
_IS_CYCLIC = f"ending = '{CYCLE}'"


def resolve_hierarchy(df: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Return each row's ``root``, its ``depth`` and the ``ending`` of its ancestor path.

    A path ends at the ``TOP``, a row without a parent, or is ``DANGLING`` at a row whose parent
    does not exist. If it reaches a ``CYCLE``, the root is the cycle's minimum id and the depth
    is the distance to the cycle.
    """
    nodes = df.select(col(id_col).alias("node"), col(parent_col).alias("parent"))
    with StagingArea(df.sparkSession) as staging:
        passes = _traverse_ancestors(nodes, staging)
        cyclic_paths = _find_cyclic_paths(passes[-1])
        without_cycle_edges = cyclic_paths.selectExpr(
            "node", "if(on_cycle, NULL, parent) AS parent", "lowest AS cycle"
        )
        terminated_df = _union_terminated_paths(passes).selectExpr(
            "node", "last AS root", "depth", "ending"
        )
        cyclic_df = _union_terminated_paths(
            _traverse_ancestors(without_cycle_edges, staging)
        ).selectExpr("node", "cycle AS root", "depth", f"'{CYCLE}' AS ending")
        return materialize(terminated_df.union(cyclic_df)).frame.withColumnRenamed(
            "node", id_col
        )


def compute_subtree_totals(
    df: DataFrame, id_col: str, parent_col: str, value: Column
) -> DataFrame:
    """Return each row's ``own`` value and the ``family_size`` and ``total`` of its subtree.

    A subtree includes its root and counts each node once, so all rows on a cycle share one subtree.
    """
    nodes = df.select(
        col(id_col).alias("node"), col(parent_col).alias("parent"), value.alias("own")
    )
    sums = [F.sum(name).alias(name) for name in ("family_size", "total")]
    with StagingArea(df.sparkSession) as staging:
        passes = _traverse_ancestors(nodes, staging)
        # After pass k a node's totals cover descendants fewer than 2**k levels below. Adding them
        # to the ancestor 2**k levels above doubles the depth covered.
        totals = passes[0].selectExpr(
            "node", "own", "1L AS family_size", "own AS total"
        )
        row_count = _estimate_shuffle_rows(passes[0])
        totals = SkewAwarePartitioning(totals, ["node"], row_count).cut(totals, "node")
        for paths in passes[:-1]:
            # Shuffle the pointers to match the partitioning of the totals. Their files are too
            # compressed to tell whether they would be safe to broadcast.
            pointers = paths.select("node", "next").hint("merge")
            contributions = totals.join(pointers, "node", "left").selectExpr(
                "posexplode(array_compact(array(node, next))) AS (place, node)",
                "node AS origin",
                "own",
                "family_size",
                "total",
            )
            partitioning = SkewAwarePartitioning(
                paths.selectExpr("next AS node").dropna(), ["node"], row_count
            )
            own_value = expr("if(place = 0, own, NULL)")
            partitioned = partitioning.cut(
                contributions.withColumn("own", own_value), "origin"
            )
            passthrough_aggs = expr("max(own) AS own"), expr("min(place) AS place")
            totals = (
                partitioning.combine(partitioned, *passthrough_aggs, *sums)
                .where("place = 0")
                .drop("place")
            )

        # Propagation counts values on a cycle more than once, so aggregate cycles directly instead.
        result = totals.join(_compute_cycle_totals(passes[-1]), "node", "left").select(
            col("node").alias(id_col),
            "own",
            coalesce("cycle_size", "family_size").alias("family_size"),
            coalesce("cycle_total", "total").alias("total"),
        )
        return materialize(result).frame


def _compute_cycle_totals(final_pass: DataFrame) -> DataFrame:
    """Return each node on a cycle, with the count and total of all nodes that reach that cycle."""
    partitioning = SkewAwarePartitioning(final_pass.where(_IS_CYCLIC), ["lowest"])
    cyclic_paths = partitioning.cut(_find_cyclic_paths(final_pass), "node")
    cycle_totals = partitioning.summarize(
        cyclic_paths.withColumns({"cycle_size": lit(1), "cycle_total": col("own")}),
        expr("sum(cycle_size) AS cycle_size"),
        expr("sum(cycle_total) AS cycle_total"),
    )
    members = partitioning.join(cyclic_paths.where("on_cycle"), cycle_totals)
    return members.select("node", "cycle_size", "cycle_total")


def _traverse_ancestors(nodes: DataFrame, staging: StagingArea) -> list[DataFrame]:
    """Return each pass's paths, until all have an ``ending``. Terminated paths appear only once.

    In pass k a path covers up to 2**k nodes, from ``node`` over ``depth`` hops to ``last``,
    whose parent is ``next``. ``lowest`` is its minimum id. If two consecutive paths have the same
    minimum id, they have traversed a cycle, and that id is the cycle's minimum. Cyclic paths
    keep doubling, so that all of them have the same length in the final pass.
    """
    first_pass = nodes.selectExpr(
        "*",
        "node AS last",
        "parent AS next",
        "0 AS depth",
        "node AS lowest",
        f"CASE WHEN parent IS NULL THEN '{TOP}' WHEN parent = node THEN '{CYCLE}' END AS ending",
    )
    passes = [staging.keep(first_pass)]
    row_count = _estimate_shuffle_rows(passes[0])
    while not (paths := passes[-1]).where("ending IS NULL").isEmpty():
        latest_paths = union_all(
            [paths, *(prior_pass.where(_IS_TERMINATED) for prior_pass in passes[:-1])]
        )
        continuations = latest_paths.selectExpr(
            "node AS next", "struct(last, next, depth, lowest, ending) AS rest"
        )
        active_paths = paths.where(f"({_IS_TERMINATED}) IS NOT TRUE")
        partitioning = SkewAwarePartitioning(active_paths, ["next"], row_count)
        joined = partitioning.join(
            partitioning.cut(active_paths, "node"), continuations, "left"
        )
        doubled = joined.selectExpr(
            *nodes.columns,
            "coalesce(rest.last, last) AS last",
            "rest.next AS next",
            "coalesce(depth + 1 + rest.depth, depth) AS depth",
            f"if(rest.ending = '{CYCLE}', rest.lowest, least(lowest, rest.lowest)) AS lowest",
            f"""CASE WHEN rest IS NULL THEN '{DANGLING}' WHEN lowest = rest.lowest THEN '{CYCLE}'
                     ELSE rest.ending END AS ending""",
        )
        passes.append(staging.keep(doubled))
    return passes


def _estimate_shuffle_rows(paths: DataFrame) -> int:
    """Estimate a pass's shuffled rows: at most two per node, keyed by itself and its ancestor."""
    return 2 * paths.count()


def _union_terminated_paths(passes: list[DataFrame]) -> DataFrame:
    return union_all(paths.where(_IS_TERMINATED) for paths in passes)


def _find_cyclic_paths(final_pass: DataFrame) -> DataFrame:
    """Return the nodes whose path reaches a cycle, flagging cycle members with ``on_cycle``.

    The endpoints of equal-length paths from all members of a cycle are exactly its members.
    """
    cyclic_paths = final_pass.where(_IS_CYCLIC)
    endpoints = cyclic_paths.selectExpr(
        "next AS node", "node AS origin", "true AS on_cycle"
    )
    partitioning = SkewAwarePartitioning(
        endpoints, ["node"], _estimate_shuffle_rows(cyclic_paths)
    )
    members = partitioning.combine(
        partitioning.cut(endpoints, "origin"), expr("bool_or(on_cycle) AS on_cycle")
    )
    return cyclic_paths.join(members, "node", "left").fillna({"on_cycle": False})
