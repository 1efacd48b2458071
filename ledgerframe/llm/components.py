"""Connected components of the near-duplicate document graph."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ledgerframe.operators.keyed import summarize
from ledgerframe.sources.scratch import SizedCheckpoint, StagingArea, materialize


def connected_components(edges_df: DataFrame) -> SizedCheckpoint:
    """Return (``node``, ``root``) for each non-root node; a component's root is its smallest node.

    ``edges_df`` has two non-null columns of the same orderable type. Large-star and small-star
    steps (Kiveris et al., 2014) alternate until every component is a star. They shorten paths
    geometrically and never increase the edge count. High-degree nodes are only processed in a
    partial aggregate or a join that can be split.
    """
    pairs = edges_df.toDF("a", "b").where("a <> b")
    directed_edges = pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    edges = materialize(directed_edges.distinct())
    while edges.rows and not _is_star_forest(edges.frame):
        # Each join squares the size estimates. Staging resets them, whereas a checkpoint does not.
        with StagingArea(edges_df.sparkSession) as staging:
            staged_edges = replace(edges, frame=staging.keep(_large_star(edges)))
            edges = materialize(_small_star(staged_edges).distinct())
    return edges


def spanning_links(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to a forest with the same components, to shrink a task's output."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = parent != np.arange(len(nodes))
    return nodes[is_child], nodes[parent[is_child]]


def _min_neighbours(edges: SizedCheckpoint, join_key: str) -> DataFrame:
    """Return each node's minimum smaller neighbour as ``lowest``; never larger than ``edges``."""
    min_df = summarize(edges.frame, ["node"], F.min("root").alias("lowest")).toDF(
        join_key, "lowest"
    )
    return edges.summary_for_join(min_df)


def _large_star(edges: SizedCheckpoint) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.frame.join(_min_neighbours(edges, "root"), "root", "left")
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: SizedCheckpoint) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    joined = edges.frame.join(_min_neighbours(edges, "node"), "node")
    return joined.selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (member, has_root)"
    )
    degrees = endpoints.groupBy("member").agg(
        expr("any(has_root) AND count(*) > 1 AS is_inner")
    )
    return degrees.where("is_inner").count() == 0
