"""A hierarchical navigable small-world (HNSW) graph over the unit vectors of one shard.

Based on Malkov and Yashunin, "Efficient and Robust Approximate Nearest Neighbor Search Using Hierarchical
Navigable Small World Graphs" (2018). Queries traverse the graph in batches so that NumPy can vectorize the search.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEGREE = 32
NO_LINK = -1

_LAYER_RATIO = 16
_BUILD_BEAM_WIDTH = 48
_DESCENT_BEAM_WIDTH = 4
_EXPANSIONS_PER_STEP = 4
# Memory budget for the visited flags of one query batch.
_VISITED_BYTES = 1 << 22
_EMPTY_ENTRY = np.int64(np.iinfo(np.int64).max)


def layer_sizes(num_nodes: int) -> list[int]:
    """Return the node count of each layer, bottom first. Nodes are in random order, so each layer is a prefix."""
    return (
        [num_nodes]
        if num_nodes <= DEGREE
        else [num_nodes, *layer_sizes(num_nodes // _LAYER_RATIO)]
    )


@dataclass(frozen=True)
class Graph:
    """An HNSW index with node 0 as its entry point.

    `layers[l][node]` lists a node's neighbors on layer l, padded with NO_LINK.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        """Build the graph in batches of a quarter of its current size, searching the existing nodes for neighbors."""
        graph = cls(
            vectors,
            [
                np.full((size, DEGREE), NO_LINK, np.int32)
                for size in layer_sizes(len(vectors))
            ],
        )
        num_inserted = 1
        while num_inserted < len(vectors):
            top_layer = sum(len(links) > num_inserted for links in graph.layers) - 1
            batch = np.arange(
                num_inserted,
                min(
                    num_inserted + max(num_inserted // 4, 1),
                    len(graph.layers[top_layer]),
                ),
            )
            layer_candidates = [
                graph.search(vectors[batch], _BUILD_BEAM_WIDTH, layer)[0]
                for layer in range(top_layer + 1)
            ]
            for links, candidates in zip(graph.layers, layer_candidates):
                links[batch] = graph._diverse(batch, candidates)
                graph._link_back(links, batch)
            num_inserted += len(batch)
        return graph

    def search(
        self, queries: np.ndarray, beam_width: int, layer: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `beam_width` approximate nearest neighbors of each query and their cosine similarities.

        Results are sorted nearest first and padded with NO_LINK. The search is exhaustive if the beam
        is at least as wide as the layer.
        """
        nodes = np.empty((len(queries), beam_width), np.int32)
        cosines = np.empty((len(queries), beam_width), np.float32)
        batch_size = min(
            max(_VISITED_BYTES // max(len(self.vectors), 64 * beam_width), 1), 256
        )
        layer_size = len(self.layers[layer])
        is_complete = self.layers[layer][-1, 0] != NO_LINK
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            entry_points = np.zeros((len(queries[batch]), 1), np.int32)
            for links in self.layers[:layer:-1]:
                entry_points, _ = self._walk(
                    links, queries[batch], entry_points, _DESCENT_BEAM_WIDTH
                )
            if is_complete and beam_width >= layer_size:
                entry_points = np.tile(
                    np.arange(layer_size, dtype=np.int32), (len(entry_points), 1)
                )
            nodes[batch], cosines[batch] = self._walk(
                self.layers[layer], queries[batch], entry_points, beam_width
            )
        return nodes, cosines

    def _walk(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first beam search on one layer.

        Each beam entry packs (distance, node, expanded) into one integer, so a plain sort ranks the beam.
        """
        stride = len(links) + 1
        visited = np.zeros(len(queries) * stride, bool)
        visited[::stride] = True
        beams = np.full((len(queries), beam_width), _EMPTY_ENTRY)
        active = np.arange(len(queries))
        frontier = entry_points[:, None, :]
        while active.size:
            is_new = np.empty(frontier.shape, bool)
            for column in range(frontier.shape[1]):
                flag_indices = frontier[:, column] + (active * stride + 1)[:, None]
                is_new[:, column] = ~visited[flag_indices]
                visited[flag_indices] = True
            frontier = frontier.reshape(len(active), -1)
            distances = np.float32(2) - self._cosines(queries[active], frontier)
            packed = (distances.view(np.int32).astype(np.int64) << 32) | (frontier << 1)
            merged = np.hstack(
                [
                    beams[active],
                    np.where(is_new.reshape(packed.shape), packed, _EMPTY_ENTRY),
                ]
            )
            beams[active] = best = np.sort(merged, axis=1)[:, :beam_width]

            unexpanded = (best & 1) == 0
            active = active[unexpanded.any(axis=1)]
            unexpanded = unexpanded[unexpanded.any(axis=1)]
            columns = np.argsort(~unexpanded, axis=1, kind="stable")[
                :, :_EXPANSIONS_PER_STEP
            ]
            selected = beams[active[:, None], columns]
            beams[active[:, None], columns] = selected | 1
            frontier = links[
                _decode_node_ids(np.where(selected & 1, selected[:, :1], selected))
            ]
        distances = (beams >> 32).astype(np.int32).view(np.float32)
        return np.where(
            beams == _EMPTY_ENTRY, NO_LINK, _decode_node_ids(beams)
        ), np.where(beams == _EMPTY_ENTRY, -2, 2 - distances)

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.matmul(
            self.vectors.take(nodes, axis=0, mode="clip"), queries[:, :, None]
        )[:, :, 0]

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Select neighbors with the HNSW diversity heuristic.

        Candidates closer to the node than to any already selected neighbor come first. The nearest
        pruned candidates fill the remaining slots.
        """
        neighbors = np.empty((len(nodes), DEGREE), np.int32)
        for start in range(0, len(nodes), 256):
            batch = slice(start, start + 256)
            cosines = self._cosines(self.vectors[nodes[batch]], candidates[batch])
            order = np.argsort(
                np.where(candidates[batch] == NO_LINK, 2, -cosines), axis=1
            )
            ranked = np.take_along_axis(candidates[batch], order, 1)
            cosines = np.take_along_axis(cosines, order, 1)
            vectors = self.vectors[ranked]
            dominates = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
            pruned = ranked == NO_LINK
            for rank in range(ranked.shape[1] - 1):
                pruned[:, rank + 1 :] |= (
                    dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
                )
            neighbors[batch] = np.take_along_axis(
                ranked, np.argsort(pruned, axis=1, kind="stable")[:, :DEGREE], 1
            )
        return neighbors

    def _link_back(self, links: np.ndarray, batch: np.ndarray) -> None:
        """Add reverse edges: each neighbor of a new node reselects from its existing and its nearest new links."""
        cosines = self._cosines(self.vectors[batch], links[batch])
        row, column = np.nonzero(links[batch] != NO_LINK)
        order = np.lexsort((-cosines[row, column], links[batch[row], column]))
        sources = batch[row][order]
        targets = links[batch[row], column][order]
        nodes, group_starts, node_indices = np.unique(
            targets, return_index=True, return_inverse=True
        )
        rank = np.arange(len(targets)) - group_starts[node_indices]
        reverse_links = np.full((len(nodes), DEGREE), NO_LINK, np.int32)
        reverse_links[node_indices[rank < DEGREE], rank[rank < DEGREE]] = sources[
            rank < DEGREE
        ]
        links[nodes] = self._diverse(nodes, np.hstack([links[nodes], reverse_links]))


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return ((entries & 0xFFFFFFFF) >> 1).astype(np.int32)
