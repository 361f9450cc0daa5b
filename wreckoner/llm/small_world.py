"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2016).

Nodes are numbered in random order, so each layer can simply hold a prefix of the layer below it.
A layer is an adjacency array with a fixed number of neighbour slots per node; -1 marks a free slot.
Insertions and searches are batched so that the work stays vectorized in NumPy.
"""

from math import ceil

import numpy as np

from wreckoner.llm.batches import positions_in_segments, find_run_offsets
from wreckoner.runtime import register_module_by_value

register_module_by_value(__name__)

_SEARCH_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 8


def build_layers(vectors: np.ndarray, degree: int, width: int) -> list[np.ndarray]:
    """Build the HNSW layers, bottom first. The bottom layer has ``2 * degree`` slots per node."""
    layers = [np.full((len(vectors), 2 * degree), -1, np.int32)]
    while len(layers[-1]) > degree:
        layers.append(np.full((ceil(len(layers[-1]) / degree), degree), -1, np.int32))
    n_inserted = 1
    while n_inserted < len(vectors):
        # Nodes in one batch cannot link to each other, so keep batches small relative to the graph.
        batch_size = min(
            n_inserted // 8 + 1, _SEARCH_BATCH_SIZE, len(vectors) - n_inserted
        )
        new_nodes = np.arange(n_inserted, n_inserted + batch_size)
        entry_points = np.zeros(batch_size, np.int64)
        for adjacency in reversed(layers):
            in_layer = new_nodes < len(adjacency)
            candidates, scores = _beam_search(
                vectors,
                adjacency,
                vectors[new_nodes],
                entry_points,
                width if in_layer[0] else 1,
            )
            if in_layer[0]:
                neighbours = _select_diverse_neighbours(
                    vectors, candidates[in_layer], scores[in_layer], degree
                )
                _add_bidirectional_edges(
                    vectors, adjacency, new_nodes[in_layer], neighbours
                )
            entry_points = candidates[:, 0]
        n_inserted += batch_size
    return layers


def search_layers(
    vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, width: int
) -> np.ndarray:
    """Return the top ``width`` nodes found for each query by inner product, padded with -1."""
    results = []
    for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
        query_batch = queries[start : start + _SEARCH_BATCH_SIZE]
        entry_points = np.zeros(len(query_batch), np.int64)
        for adjacency in layers[:0:-1]:
            entry_points = _beam_search(
                vectors, adjacency, query_batch, entry_points, 1
            )[0][:, 0]
        results.append(
            _beam_search(vectors, layers[0], query_batch, entry_points, width)[0]
        )
    return np.concatenate(results)


def _beam_search(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run beam search on one layer and return each query's top nodes and scores, best first."""
    rows = np.arange(len(queries))
    nodes = np.full((len(queries), width), -1)
    scores = np.full(nodes.shape, -np.inf)
    nodes[:, 0], scores[:, 0] = entry_points, np.vecdot(queries, vectors[entry_points])
    unexpanded = nodes >= 0
    visited = np.zeros(len(queries) * len(adjacency), bool)
    visited[rows * len(adjacency) + entry_points] = True

    while unexpanded.any():
        row, slot = np.nonzero(
            unexpanded & (unexpanded.cumsum(axis=1) <= _EXPANSIONS_PER_STEP)
        )
        unexpanded[row, slot] = False
        neighbours = adjacency[nodes[row, slot]]
        frontier = (row[:, None] * len(adjacency) + neighbours)[neighbours >= 0]
        frontier = np.sort(frontier[~visited[frontier]])
        frontier = frontier[find_run_offsets(frontier)[:-1]]
        visited[frontier] = True
        row, node = np.divmod(frontier, len(adjacency))
        score = _inner_products(queries, row, vectors, node)
        improves_beam = score > scores[row, -1]
        if not improves_beam.any():
            continue
        updated_rows, (new_nodes, new_scores) = _to_padded_rows(
            row[improves_beam], node[improves_beam], score[improves_beam]
        )
        top_indices = np.argsort(
            -np.hstack([scores[updated_rows], new_scores]), kind="stable"
        )[:, :width]
        for beam, new_values in (
            (nodes, new_nodes),
            (scores, new_scores),
            (unexpanded, new_nodes >= 0),
        ):
            beam[updated_rows] = np.take_along_axis(
                np.hstack([beam[updated_rows], new_values]), top_indices, axis=1
            )
    return nodes, scores


def _add_bidirectional_edges(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    new_nodes: np.ndarray,
    neighbours: np.ndarray,
) -> None:
    """Link new nodes and their neighbours in both directions, pruning lists that overflow."""
    n_slots = adjacency.shape[1]
    adjacency[new_nodes, : neighbours.shape[1]] = neighbours
    row, slot = np.nonzero(neighbours >= 0)
    sources = new_nodes[row]
    targets = neighbours[row, slot]
    order = np.lexsort((-_inner_products(vectors, sources, vectors, targets), targets))
    targets, (incoming,) = _to_padded_rows(targets[order], sources[order])
    merged = -np.sort(-np.hstack([adjacency[targets], incoming[:, :n_slots]]))
    adjacency[targets] = merged[:, :n_slots]

    degrees = (merged >= 0).sum(axis=1)
    overflow_rows = np.argsort(degrees)[np.count_nonzero(degrees <= n_slots) :]
    for start in range(0, len(overflow_rows), _SEARCH_BATCH_SIZE):
        batch_rows = overflow_rows[start : start + _SEARCH_BATCH_SIZE]
        nodes = merged[batch_rows, : degrees[batch_rows].max()]
        scores = np.where(
            nodes >= 0, np.matvec(vectors[nodes], vectors[targets[batch_rows]]), -np.inf
        )
        score_order = np.argsort(-scores, kind="stable")
        ranked = (
            np.take_along_axis(values, score_order, axis=1)
            for values in (nodes, scores)
        )
        adjacency[targets[batch_rows]] = _select_diverse_neighbours(
            vectors, *ranked, n_slots
        )


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, scores: np.ndarray, max_neighbours: int
) -> np.ndarray:
    """Select neighbours from ranked candidates using the HNSW diversity heuristic.

    Candidates closer to an already selected neighbour than to the query only fill leftover slots.
    """
    candidate_vectors = vectors[nodes]
    dominates = candidate_vectors @ candidate_vectors.mT > scores[:, None, :]
    pruned = nodes < 0
    for rank in range(nodes.shape[1] - 1):
        pruned[:, rank + 1 :] |= dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
    return np.take_along_axis(
        nodes, np.argsort(pruned, kind="stable")[:, :max_neighbours], axis=1
    )


def _inner_products(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
):
    """Compute each ``left[left_indices[i]] @ right[right_indices[i]]`` in CPU-cache-sized batches."""
    products = np.empty(len(left_indices))
    for start in range(0, len(left_indices), 512):
        batch = slice(start, start + 512)
        products[batch] = np.vecdot(
            left.take(left_indices[batch], axis=0),
            right.take(right_indices[batch], axis=0),
        )
    return products


def _to_padded_rows(
    rows: np.ndarray, *columns: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Group each column by the sorted ``rows`` into a matrix padded with -1 (-inf for floats)."""
    offsets = find_run_offsets(rows)
    sizes = np.diff(offsets)
    cell_indices = np.repeat(np.arange(len(sizes)), sizes), positions_in_segments(sizes)
    matrices = []
    for values in columns:
        matrix = np.full(
            (len(sizes), sizes.max()), -np.inf if values.dtype.kind == "f" else -1
        )
        matrix[cell_indices] = values
        matrices.append(matrix)
    return rows[offsets[:-1]], matrices
