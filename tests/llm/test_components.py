"""Tests for distributed and task-local connected components."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np

from ledgerframe.llm.components import connected_components, spanning_links
from ledgerframe.sources.database import create_literal_table
from tests.llm.corpus import reference_connected_components
from tests.support import collect_by_key

_rng = random.Random(1)
CHAIN_EDGES = list(pairwise(_rng.sample(range(60), 60)))
STAR_EDGES = [(199, leaf) for leaf in range(100, 199)]
RANDOM_EDGES = [
    (_rng.randrange(200, 400), _rng.randrange(200, 400)) for _ in range(120)
]
EDGES = CHAIN_EDGES + STAR_EDGES + RANDOM_EDGES + RANDOM_EDGES[:9] + [(500, 500)]
EXPECTED_ROOTS = {
    node: root
    for node, root in reference_connected_components(range(501), EDGES).items()
    if node != root
}


def test_finds_component_roots_for_chains_stars_and_duplicate_edges(spark):
    components = connected_components(
        create_literal_table(spark, EDGES, "a long, b long")
    )

    assert collect_by_key(components.frame, "node", "root") == EXPECTED_ROOTS


def test_spanning_links_maps_each_non_root_node_to_its_root():
    nodes, roots = spanning_links(*np.array(EDGES).T)

    assert dict(zip(nodes, roots, strict=True)) == EXPECTED_ROOTS


def test_converges_on_long_chain(spark):
    components = connected_components(spark.range(20_000).selectExpr("id", "id + 1"))

    assert collect_by_key(components.frame, "node", "root") == dict.fromkeys(
        range(1, 20_001), 0
    )
