"""Hierarchical navigable small world (HNSW) graph over one shard's unit vectors (Malkov and Yashunin, 2018).

Nodes are numbered from the top level down, so each layer holds a prefix of the nodes and node 0 is the entry point.
A layer is a single array with a fixed number of neighbour slots per node. Searches are vectorized across queries.
"""

from dataclasses import dataclass

import numpy as np

NO_NODE = -1
SEARCH_BATCH_SIZE = 256
EXPANSIONS_PER_STEP = 6

SearchResult = tuple[np.ndarray, np.ndarray]


@dataclass
class SmallWorld:
    """An HNSW index: unit ``vectors`` and the adjacency arrays of its ``layers``, bottom layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> "SmallWorld":
        """Build the graph, inserting in batches that are small relative to it. Vectors should be in random order."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        max_degrees = [2 * degree] + [degree] * (len(layer_sizes) - 1)
        layers = [
            np.full(shape, NO_NODE, np.int32) for shape in zip(layer_sizes, max_degrees)
        ]
        graph, n_inserted = cls(vectors, layers), 1
        while n_inserted < len(vectors):
            batch_size = min(
                SEARCH_BATCH_SIZE, n_inserted // 4 + 1, len(vectors) - n_inserted
            )
            graph._insert(
                np.arange(n_inserted, n_inserted + batch_size), degree, beam_width
            )
            n_inserted += batch_size
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the ``beam_width`` nearest nodes found per unit query, nearest first, padded with :data:`NO_NODE`."""
        nodes = np.zeros((len(queries), 1), np.int64)
        for level in reversed(range(len(self.layers))):
            nodes, _ = self._search_layer(
                self.layers[level], queries, nodes[:, 0], 1 if level else beam_width
            )
        return nodes

    def _insert(self, new_nodes: np.ndarray, degree: int, beam_width: int) -> None:
        queries = self.vectors[new_nodes]
        entry_points = np.zeros(len(new_nodes), np.int64)
        for layer in reversed(self.layers):
            layer_nodes = new_nodes[new_nodes < len(layer)]
            nodes, similarities = self._search_layer(
                layer, queries, entry_points, beam_width if len(layer_nodes) else 1
            )
            entry_points = nodes[:, 0]
            if count := len(layer_nodes):
                # Nodes in the same batch cannot reach each other through the graph yet, so add them as candidates.
                batch_similarities = queries[:count] @ queries[:count].T
                np.fill_diagonal(batch_similarities, -np.inf)
                candidates = np.hstack(
                    [nodes[:count], np.tile(layer_nodes, (count, 1))]
                )
                neighbours = self._diverse(
                    *_top_k(
                        candidates,
                        np.hstack([similarities[:count], batch_similarities]),
                        beam_width,
                    ),
                    degree,
                )
                layer[layer_nodes, : neighbours.shape[1]] = neighbours
                self._link_back(layer, layer_nodes, neighbours)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> SearchResult:
        """Beam-search one layer, expanding each query's nearest unexpanded nodes until none remain."""
        rows = np.arange(len(queries))[:, None]
        # The last column is a sentinel for NO_NODE, which is always marked as visited and expanded.
        visited, expanded = np.zeros((2, len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = expanded[:, NO_NODE] = visited[
            rows[:, 0], entry_points
        ] = True
        nodes = entry_points[:, None]
        similarities = np.einsum("qd,qd->q", self.vectors[entry_points], queries)[
            :, None
        ]
        while (pending := ~expanded[rows, nodes]).any():
            ranks = np.cumsum(pending, axis=1) * pending
            candidates = np.full(
                (len(queries), min(EXPANSIONS_PER_STEP, ranks.max()), layer.shape[1]),
                NO_NODE,
            )
            for rank in range(candidates.shape[1]):
                query_indices, slots = np.nonzero(ranks == rank + 1)
                current = nodes[query_indices, slots]
                neighbours, expanded[query_indices, current] = layer[current], True
                candidates[query_indices, rank] = np.where(
                    visited[query_indices[:, None], neighbours], NO_NODE, neighbours
                )
                visited[query_indices[:, None], neighbours] = True
            candidates = candidates.reshape(len(queries), -1)
            valid = np.flatnonzero(candidates != NO_NODE)
            scores = np.full(candidates.shape, -np.inf, np.float32)
            pairs = self.vectors.take(candidates.ravel()[valid], axis=0), queries.take(
                valid // candidates.shape[1], axis=0
            )
            scores.ravel()[valid] = np.einsum("nd,nd->n", *pairs)
            nodes, similarities = _top_k(
                np.hstack([nodes, candidates]),
                np.hstack([similarities, scores]),
                beam_width,
            )
        return nodes, similarities

    def _diverse(
        self, nodes: np.ndarray, similarities: np.ndarray, count: int
    ) -> np.ndarray:
        """Select neighbours from sorted candidates, preferring those closer to the base node than to any selected so far.

        The other candidates fill any remaining slots. Edges that point in different directions keep a dense cluster
        connected to the rest of the graph.
        """
        vectors = self.vectors.take(nodes, axis=0)
        pairwise_similarities = vectors @ vectors.transpose(0, 2, 1)
        preferred = nodes != NO_NODE
        for i in range(nodes.shape[1] - 1):
            rest = slice(i + 1, None)
            preferred[:, rest] &= ~preferred[:, i, None] | (
                pairwise_similarities[:, i, rest] <= similarities[:, rest]
            )
        return np.take_along_axis(
            nodes, np.argsort(~preferred, axis=1, kind="stable")[:, :count], axis=1
        )

    def _link_back(
        self, layer: np.ndarray, new_nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add the reverse edges, reselecting the neighbours of any node that would exceed the maximum degree."""
        targets = neighbours.ravel()
        sources = np.repeat(new_nodes, neighbours.shape[1])
        max_degree = layer.shape[1]
        order = np.argsort(targets, kind="stable")[
            np.count_nonzero(targets == NO_NODE) :
        ]
        targets, sources = targets[order], sources[order]
        # A node with many new incoming edges is updated over several rounds to bound the array sizes.
        rounds, slots = np.divmod(
            np.arange(len(targets)) - np.searchsorted(targets, targets),
            max(max_degree // 4, 1),
        )
        for round_index in range(rounds.max(initial=-1) + 1):
            in_round = rounds == round_index
            base_nodes, rows = np.unique(targets[in_round], return_inverse=True)
            nodes = np.hstack(
                [
                    layer[base_nodes],
                    np.full((len(base_nodes), slots[in_round].max() + 1), NO_NODE),
                ]
            )
            nodes[rows, max_degree + slots[in_round]] = sources[in_round]
            nodes = -np.sort(-nodes, axis=1)
            layer[base_nodes], overflows = (
                nodes[:, :max_degree],
                nodes[:, max_degree] != NO_NODE,
            )
            base_nodes = base_nodes[overflows]
            nodes = nodes[overflows]
            similarities = np.einsum(
                "ond,od->on", self.vectors.take(nodes, axis=0), self.vectors[base_nodes]
            )
            similarities[nodes == NO_NODE] = -np.inf
            layer[base_nodes] = self._diverse(
                *_top_k(nodes, similarities, nodes.shape[1]), max_degree
            )


def _top_k(nodes: np.ndarray, similarities: np.ndarray, k: int) -> SearchResult:
    order = np.argsort(-similarities, axis=1)[:, :k]
    similarities = np.take_along_axis(similarities, order, axis=1)
    return (
        np.where(
            similarities > -np.inf, np.take_along_axis(nodes, order, axis=1), NO_NODE
        ),
        similarities,
    )
