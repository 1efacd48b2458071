"""Hierarchical navigable small world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Similarity is the inner product. Nodes are in random order, so layer ``l`` simply holds the first
``n / links**l`` of them, and node 0 is the entry point. A layer is a flat array with a fixed number
of neighbour slots per node, padded with -1. Searches and insertions are vectorized over batches.
"""

from __future__ import annotations

import numpy as np

from ledgerframe.llm.batches import (
    flag_run_starts,
    lengths_to_offsets,
    positions_in_runs,
)

_VECTOR_BATCH_SIZE = 128
_EXPANSIONS_PER_STEP = 4
_EXPANDED = 1
# Sentinel key for an empty beam slot: sorts last, is flagged as expanded and decodes to node -1.
_EMPTY_SLOT = np.iinfo(np.int64).max


class Graph:
    """HNSW graph over float32 ``vectors``, with layers as views of the flat ``neighbours`` array."""

    def __init__(
        self, vectors: np.ndarray, links: int, neighbours: np.ndarray | None = None
    ):
        shapes = [(len(vectors), 2 * links)]
        while shapes[-1][0] > links:
            shapes.append((-(-shapes[-1][0] // links), links))
        offsets = lengths_to_offsets(
            [num_nodes * max_degree for num_nodes, max_degree in shapes]
        )
        self.vectors, self.links = vectors, links
        self.neighbours = (
            np.full(offsets[-1], -1, np.int32) if neighbours is None else neighbours
        )
        flat_layers = np.split(self.neighbours, offsets[1:-1])
        self.layers = [
            layer.reshape(shape) for layer, shape in zip(flat_layers, shapes)
        ]

    @classmethod
    def build(cls, vectors: np.ndarray, links: int, beam: int) -> Graph:
        """Build a graph, inserting vectors in batches that are small relative to its current size."""
        graph, num_inserted = cls(vectors, links), 1
        while num_inserted < len(vectors):
            batch_size = min(
                1 + num_inserted // 16, _VECTOR_BATCH_SIZE, len(vectors) - num_inserted
            )
            graph._insert(np.arange(num_inserted, num_inserted + batch_size), beam)
            num_inserted += batch_size
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the ``beam`` nearest nodes found per query, nearest first and padded with -1."""
        results = np.empty((len(queries), beam), np.int64)
        for start in range(0, len(queries), _VECTOR_BATCH_SIZE):
            batch = queries[start : start + _VECTOR_BATCH_SIZE]
            entry_points = np.zeros((len(batch), 1), np.int64)
            for layer in self.layers[:0:-1]:
                entry_points = self._search_layer(
                    layer, batch, entry_points, _EXPANSIONS_PER_STEP
                )
            results[start : start + len(batch)] = self._search_layer(
                self.layers[0], batch, entry_points, beam
            )
        return results

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        products = np.matmul(self.vectors.take(nodes, axis=0), queries[:, :, None])[
            :, :, 0
        ]
        return np.where(nodes >= 0, products, -np.inf)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Best-first search: expand each beam's nearest unexpanded nodes until none remain."""
        beams = np.full((len(queries), max(beam, entry_points.shape[1])), _EMPTY_SLOT)
        entry_keys = _encode_beam_keys(
            self._scores(queries, entry_points), entry_points
        )
        beams[:, : entry_points.shape[1]] = np.where(
            entry_points >= 0, entry_keys, _EMPTY_SLOT
        )
        # One row of flags per query. The first flag in each row is for the padding node (-1).
        unvisited = np.ones(len(queries) * (len(layer) + 1), bool)
        row_offsets = np.arange(1, len(unvisited), len(layer) + 1)[:, None]
        unvisited[row_offsets + entry_points] = unvisited[row_offsets - 1] = False

        results = np.empty((len(queries), beam), np.int64)
        active = np.arange(len(queries))
        while len(active):
            candidates = _expand_beams(beams, layer)
            flag_idx = row_offsets[active] + candidates
            is_new = unvisited.take(flag_idx)
            is_new[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
            new_idx = np.flatnonzero(is_new)
            unvisited[flag_idx.take(new_idx)] = False

            nodes = candidates.take(new_idx)
            query_idx = active.take(new_idx // candidates.shape[1])
            scores = np.vecdot(
                self.vectors.take(nodes, axis=0), queries.take(query_idx, axis=0)
            )
            new_keys = np.full(candidates.shape, _EMPTY_SLOT)
            new_keys.ravel()[new_idx] = _encode_beam_keys(scores, nodes)
            beams = np.sort(np.hstack([beams, new_keys]))[:, : beams.shape[1]]

            is_done = (np.bitwise_and.reduce(beams, axis=1) & _EXPANDED).astype(bool)
            results[active[is_done]] = _decode_node_ids(beams[is_done, :beam])
            active, beams = active[~is_done], beams[~is_done]
        return results

    def _insert(self, nodes: np.ndarray, beam: int) -> None:
        entry_points = np.zeros((len(nodes), 1), np.int64)
        for layer in reversed(self.layers):
            in_layer = nodes < len(layer)
            beam_width = beam if in_layer.any() else _EXPANSIONS_PER_STEP
            entry_points = self._search_layer(
                layer, self.vectors[nodes], entry_points, beam_width
            )
            if in_layer.any():
                self._link(layer, nodes[in_layer], entry_points[in_layer])

    def _link(
        self, layer: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
    ) -> None:
        """Link new nodes to their best candidates, add reverse edges and prune overflowing lists."""
        max_degree = layer.shape[1]
        layer[nodes] = self._select(nodes, candidates, max_degree)

        selected = layer[nodes, : self.links]
        sources = np.repeat(nodes, self.links)[selected.ravel() >= 0]
        targets = selected[selected >= 0]
        order = np.argsort(targets, kind="stable")
        is_first = flag_run_starts(targets[order])
        unique_targets = targets[order][is_first]
        positions = positions_in_runs(is_first)
        candidate_lists = np.full((len(unique_targets), positions.max() + 1), -1)
        candidate_lists[np.cumsum(is_first) - 1, positions] = sources[order]
        candidate_lists = np.hstack([layer[unique_targets], candidate_lists])
        # Neighbour selection is quadratic in list length, so batch lists of similar length.
        lengths = max_degree + np.diff(np.flatnonzero(is_first), append=len(is_first))
        for batch in np.array_split(
            np.argsort(lengths), 1 + len(lengths) // _VECTOR_BATCH_SIZE
        ):
            candidates = candidate_lists[batch, : lengths[batch[-1]]]
            layer[unique_targets[batch]] = self._select(
                unique_targets[batch], candidates, max_degree
            )

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select neighbours, preferring candidates closer to the node than to any already selected.

        This preserves edges between clusters. The nearest pruned candidates fill any spare slots.
        """
        pad_width = max(max_degree - candidates.shape[1], 0)
        candidates = np.pad(candidates, ((0, 0), (0, pad_width)), constant_values=-1)
        rows = np.arange(len(nodes))[:, None]
        scores = self._scores(self.vectors[nodes], candidates)
        order = np.argsort(-scores, axis=1)
        candidates = candidates[rows, order]
        scores = scores[rows, order]

        vectors = self.vectors.take(candidates, axis=0)
        dominates = (
            np.matmul(vectors, vectors.transpose(0, 2, 1).copy()) > scores[:, None, :]
        )
        # With the nodes on the last axis, each step below works on contiguous memory.
        is_pruned = (candidates < 0).T.copy()
        for rank, is_dominated in enumerate(dominates.transpose(1, 2, 0).copy()):
            is_pruned[rank + 1 :] |= is_dominated[rank + 1 :] & ~is_pruned[rank]
        return candidates[
            rows, np.argsort(is_pruned.T, axis=1, kind="stable")[:, :max_degree]
        ]


def _encode_beam_keys(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack score, node id and an unset ``_EXPANDED`` bit into an int64 that sorts nearest first."""
    bits = (-scores).view(np.int32)
    # Negative floats sort in reverse when viewed as integers, so flip their magnitude bits.
    sortable_bits = bits ^ (bits >> 31 & 0x7FFFFFFF)
    return sortable_bits.astype(np.int64) << 32 | nodes << 1


def _decode_node_ids(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.int32) >> 1


def _expand_beams(beams: np.ndarray, layer: np.ndarray) -> np.ndarray:
    """Mark each beam's nearest unexpanded nodes as expanded and return their sorted neighbour ids."""
    rows = np.arange(len(beams))[:, None]
    is_expanded = (beams & _EXPANDED).astype(bool)
    selected = np.argsort(is_expanded, axis=1, kind="stable")[:, :_EXPANSIONS_PER_STEP]
    keys = beams[rows, selected]
    beams[rows, selected] = keys | _EXPANDED
    candidates = layer.take(_decode_node_ids(keys), axis=0)
    candidates[is_expanded[rows, selected]] = -1
    return np.sort(candidates.reshape(len(beams), -1))
