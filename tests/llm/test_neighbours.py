"""Tests for nearest neighbour search, using brute-force search as the reference."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from ledgerframe.llm.hnsw import Graph
from ledgerframe.llm.neighbours import build_index, nearest_neighbours
from ledgerframe.sources.database import create_literal_table
from tests.llm.corpus import NO_BROADCAST_SETTINGS, with_extra_columns
from tests.support import settings

_rng = np.random.default_rng(8)
VECTORS_BY_DISTRIBUTION = {
    "uniform": _rng.normal(size=(2000, 64)),
    "clustered": _rng.normal(size=(4, 32)).repeat(500, 0)
    + _rng.normal(0, 0.05, (2000, 32)),
    "unequal norms": _rng.normal(size=(2000, 32)) * _rng.lognormal(size=(2000, 1)),
}


def collect_rankings(neighbours) -> dict[int, list[tuple[int, float]]]:
    rankings = defaultdict(list)
    for row in sorted(neighbours.collect()):
        rankings[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(rankings[row.query_id])
    return rankings


def recall_at_k(
    rankings: dict[int, list[tuple[int, float]]], vectors: np.ndarray, k: int = 20
) -> float:
    """Return the mean recall@k. Vector ids must be row indices into ``vectors``."""
    recalls = []
    for query_id, results in rankings.items():
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        rescored = [(vec_id, scores[vec_id]) for vec_id, _ in results]
        assert results == sorted(rescored, key=lambda result: (-result[1], result[0]))
        recalls.append(len({vec_id for vec_id, _ in results} & set(top_k)) / k)
    return np.mean(recalls)


@pytest.mark.parametrize("shape", VECTORS_BY_DISTRIBUTION)
def test_hnsw_graph_has_expected_layer_sizes_and_high_recall(shape):
    vectors = (
        np.random.default_rng(0)
        .permutation(VECTORS_BY_DISTRIBUTION[shape])
        .astype(np.float32)
    )

    graph = Graph(vectors, 16, Graph.build(vectors, links=16, beam=64).neighbours)

    expected = np.argsort(-vectors[:100] @ vectors.T, axis=1)[:, :20]
    actual = graph.search(vectors[:100], beam=128)[:, :20]
    assert [layer.shape for layer in graph.layers] == [(2000, 32), (125, 16), (8, 16)]
    assert np.mean([np.isin(*pair) for pair in zip(expected, actual)]) >= 0.95


def test_search_orders_mixed_sign_scores_and_pads_to_beam_width():
    vectors = np.array(
        [[-3, 1], [2, 1], [0, 1], [-1e-30, 1], [-0.5, 1], [1e-30, 1]], np.float32
    )

    actual = Graph.build(vectors, links=4, beam=8).search(
        np.array([[1, 0]], np.float32), beam=8
    )

    assert actual.tolist() == [[1, 5, 2, 3, 4, 0, -1, -1]]


def test_merges_results_from_persisted_shards_with_many_duplicate_vectors(
    spark, tmp_path
):
    vectors = VECTORS_BY_DISTRIBUTION["uniform"].astype(np.float32).astype(np.float64)
    vectors[::3] = vectors[0]
    df = create_literal_table(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<float>"
    )

    with settings(spark, NO_BROADCAST_SETTINGS):
        build_index(df, shard_size=700).write.parquet(str(tmp_path / "index"))
        index = spark.read.parquet(str(tmp_path / "index"))
        rankings = collect_rankings(
            nearest_neighbours(index, df.where("vec_id % 20 = 0"), block_size=40)
        )

    ids_by_shard = [row.member_ids for row in index.collect()]
    assert len(ids_by_shard) == 3 and sorted(sum(ids_by_shard, [])) == list(range(2000))
    assert len(rankings) == 100 and recall_at_k(rankings, vectors) >= 0.99
    assert [vec_id for vec_id, _ in rankings[0]] == list(range(3, 63, 3))


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (1, [1, 0]),
        (5, [2, 9]),
        (4, [2, -9]),
        (4, [2, -9]),
        (3, [-1e200, 0]),
    ]
    valid_rows += [(2, [1, 1, 1])]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9, 9])]
    df = create_literal_table(spark, rows, "vec_id int, embedding array<double>")
    df = with_extra_columns(df, "shard", "dimensions", "score")

    rankings = collect_rankings(nearest_neighbours(build_index(df), df))

    assert rankings.keys() == {1, 3, 4, 5}
    assert rankings[1] == [(4, 2), (5, 2), (3, -1e200)]


def test_empty_table_has_no_neighbours(spark):
    df = create_literal_table(spark, [], "vec_id long, embedding array<float>")

    assert nearest_neighbours(build_index(df), df).collect() == []
