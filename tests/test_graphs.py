"""Tests for graph and hierarchy algorithms, checked against edge-by-edge traversal."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from ledgerframe.operators import graph
from ledgerframe.operators.graph import (
    LABEL,
    propagate_labels,
    find_strongly_connected_components,
    target,
)
from ledgerframe.operators.hierarchy import compute_subtree_totals, resolve_hierarchy
from ledgerframe.sources.database import create_literal_table
from ledgerframe.sources.scratch import StagingArea, fits_broadcast, materialize
from tests.support import collect_multiset, collect_by_key, shortest_distances, settings


def make_edges_df(spark, edges):
    return create_literal_table(spark, edges, f"n int, {target('n')} int")


def search(spark, edges, initial_labels, rule):
    labels_df = create_literal_table(spark, initial_labels, f"n int, {LABEL} int")
    return collect_by_key(
        propagate_labels(make_edges_df(spark, edges), labels_df, ["n"], rule).frame,
        "n",
        LABEL,
    )


def test_shortest_paths_on_large_ring_are_exact_with_few_checkpoints(
    spark, monkeypatch
):
    ring_edges = [(n, (n + 1) % 2000) for n in range(2000)] + [(700, 1500), (5, 5)]
    checkpoints = []
    monkeypatch.setattr(
        graph, "materialize", lambda df: checkpoints.append(1) or materialize(df)
    )

    assert search(
        spark, ring_edges, [(0, 0)], graph.SHORTEST_PATH
    ) == shortest_distances(ring_edges, [0])
    assert len(checkpoints) < 45


# At 10k the edges can be broadcast, but the labels exceed the threshold after the first iteration.
@pytest.mark.parametrize("threshold", ["32m", "10k", "-1"])
def test_per_origin_distances_are_independent_of_broadcast_threshold(spark, threshold):
    edges = [(n, n // 10 * 10 + (n + 1) % 10) for n in range(60)] + [
        (3, 3),
        (4, 8),
        (4, 8),
    ]
    labels_df = create_literal_table(
        spark, [(n, n, 0) for n in range(61)], f"origin int, n int, {LABEL} int"
    )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        result = propagate_labels(
            make_edges_df(spark, edges), labels_df, ["n"], graph.SHORTEST_PATH
        )

    expected = [
        (n, *node_distance)
        for n in range(61)
        for node_distance in shortest_distances(edges, [n]).items()
    ]
    assert collect_multiset(result.frame, "origin", "n", LABEL) == Counter(expected)
    assert result.rows == len(expected)


def test_small_file_with_many_identical_rows_is_not_broadcast(spark):
    with StagingArea(spark) as staging, settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}
    ):
        small_df, large_df = (
            staging.keep(spark.range(row_count).select(lit(1)))
            for row_count in (100, 100_000)
        )

        assert fits_broadcast(small_df) and not fits_broadcast(large_df)


def test_finds_longest_path_in_diamond_graph(spark):
    diamond_edges = [(0, 1), (1, 2), (2, 3), (0, 3), (3, 4)]

    assert search(spark, diamond_edges, [(0, 0)], graph.LONGEST_PATH) == {
        n: n for n in range(5)
    }


def test_strongly_connected_components_match_mutual_reachability(spark):
    rng = random.Random(3)
    edges = [(n, n // 6 * 6 + rng.randrange(8)) for n in range(60) for _ in range(2)]
    reachable = {n: shortest_distances(edges, [n]) for n in range(62)}
    components = {n: [m for m in reachable[n] if n in reachable[m]] for n in reachable}

    actual = collect_by_key(
        find_strongly_connected_components(make_edges_df(spark, edges), "n"),
        "n",
        "component",
        "size",
    )

    assert len(set(actual.values())) > 5
    assert actual == {
        n: (min(component), len(component))
        for n, component in components.items()
        if component[1:]
    }


@pytest.fixture(scope="module")
def parents():
    """Map nodes to parents: deep rooted, dangling and cyclic chains, plus a random graph."""
    rng = random.Random(5)
    parent_of = {n: n + 1 for n in range(160)} | {
        39: None,
        79: 999,
        159: 123,
        160: 160,
        161: 160,
    }
    parent_of |= {n: rng.choice([None, 998, *range(200, 300)]) for n in range(200, 300)}
    random_ids = dict(zip(range(1000), rng.sample(range(-500, 500), 1000), strict=True))
    return {
        random_ids[node]: random_ids.get(parent) for node, parent in parent_of.items()
    }


def get_ancestor_path(parents, node):
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def test_resolve_hierarchy_returns_root_depth_and_ending_for_each_node(spark, parents):
    def resolve_node(node):
        path = get_ancestor_path(parents, node)
        next_parent = parents[path[-1]]
        if next_parent in path:
            return (
                min(path[path.index(next_parent) :]),
                path.index(next_parent),
                "CYCLE",
            )
        return path[-1], len(path) - 1, "TOP" if next_parent is None else "DANGLING"

    resolved_df = resolve_hierarchy(
        create_literal_table(spark, parents.items(), "id int, up int"), "id", "up"
    )

    assert collect_by_key(resolved_df, "id", "root", "depth", "ending") == {
        n: resolve_node(n) for n in parents
    }


def test_subtree_totals_count_each_node_once(spark, parents):
    sizes, totals = Counter(), Counter()
    for node in parents:
        for ancestor in get_ancestor_path(parents, node):
            sizes[ancestor] += 1
            totals[ancestor] += 3 * node
    nodes_df = create_literal_table(spark, parents.items(), "id int, up int")

    subtree_totals_df = compute_subtree_totals(nodes_df, "id", "up", col("id") * 3)

    expected = {node: (3 * node, sizes[node], totals[node]) for node in parents}
    assert (
        collect_by_key(subtree_totals_df, "id", "own", "family_size", "total")
        == expected
    )
