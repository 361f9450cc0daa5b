"""Vectorized tree traversal within a task, with a model's nodes stored as flat arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wreckoner.arrays import columns_to_matrix, list_array_to_matrix
from wreckoner.runtime import register_module_by_value

register_module_by_value(__name__)


@dataclass(frozen=True)
class Router:
    """Arrays indexed by node position. A leaf is its own child, so traversal stops there."""

    roots: np.ndarray
    node_no: np.ndarray
    children: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left_categories: np.ndarray
    prediction: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, nodes: pa.Table) -> "Router":
        """Build a router from the saved nodes of one model."""
        sorted_nodes = nodes.sort_by(
            [("tree_no", "ascending"), ("node_no", "ascending")]
        ).flatten()
        columns = {
            name: sorted_nodes[name].combine_chunks()
            for name in sorted_nodes.column_names
        }
        node_no = columns["node_no"].to_numpy()
        positions = np.arange(len(node_no))
        child_no = np.column_stack([columns["left_child"], columns["right_child"]])
        children = np.where(
            child_no < 0, positions[:, None], child_no + (positions - node_no)[:, None]
        )

        split_lists = columns["split.left_categories_or_threshold"]
        node_indices = pc.list_parent_indices(split_lists).to_numpy()
        values = split_lists.flatten().to_numpy()
        is_categorical = columns["split.num_categories"].to_numpy() != -1
        threshold = np.zeros(len(node_no))
        threshold[node_indices] = values
        threshold[is_categorical] = np.nan
        counts = list_array_to_matrix(columns["impurity_stats"])
        return cls(
            roots=np.flatnonzero(node_no == 0),
            node_no=node_no,
            children=children.ravel(),
            feature=columns["split.feature_index"].to_numpy().clip(0).astype(np.intp),
            threshold=threshold,
            left_categories=_encode_node_category_pairs(
                node_indices[is_categorical[node_indices]],
                values[is_categorical[node_indices]],
            ),
            prediction=columns["prediction"].to_numpy().astype(np.int32),
            shares=counts / counts.sum(axis=1, keepdims=True),
        )

    def leaves(self, columns: Sequence[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
        """Return leaf positions of shape (n_trees, n_rows) and a mask of rows missing a feature."""
        values = columns_to_matrix(columns).T
        is_missing = np.isnan(values).any(axis=0)
        values[:, is_missing] = 0
        return (
            np.array([self._descend(root, values) for root in self.roots]),
            is_missing,
        )

    def credits(
        self, leaves: np.ndarray, labels: np.ndarray, n_features: int
    ) -> np.ndarray:
        """Return feature contributions to the probability of each row's label.

        The result has shape (n_rows, n_features) and is averaged over the trees.
        """
        positions = np.arange(len(self.node_no))
        edge_sources = positions.repeat(2)
        parents = positions.copy()
        parents[self.children[self.children != edge_sources]] = edge_sources[
            self.children != edge_sources
        ]
        prob_deltas = self.shares - self.shares[parents]
        parent_features = self.feature[parents]
        row_indices = np.arange(len(labels))
        contributions = np.zeros((len(labels), n_features))
        for root, nodes in zip(self.roots, leaves):
            while (nodes != root).any():
                contributions[row_indices, parent_features[nodes]] += prob_deltas[
                    nodes, labels
                ]
                nodes = parents[nodes]
        return contributions / len(self.roots)

    def _descend(self, root: int, values: np.ndarray) -> np.ndarray:
        """Traverse one tree level by level, for ``values`` of shape (n_features, n_rows)."""
        row_indices = np.arange(values.shape[1])
        prev_positions = None
        positions = np.full(len(row_indices), root)
        while not np.array_equal(prev_positions, positions):
            value = values.take(
                self.feature.take(positions) * len(row_indices) + row_indices
            )
            threshold = self.threshold.take(positions)
            goes_left = value <= threshold
            if len(categorical_rows := np.flatnonzero(np.isnan(threshold))):
                lookup_keys = _encode_node_category_pairs(
                    positions[categorical_rows], value[categorical_rows]
                )
                goes_left[categorical_rows] = np.isin(lookup_keys, self.left_categories)
            prev_positions = positions
            positions = self.children.take(2 * positions + ~goes_left)
        return positions


def _encode_node_category_pairs(positions: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Pack each (node position, category code) pair into a single int64 key."""
    return positions.astype(np.int64) << 32 | codes.astype(np.int64)
