"""Array-backed forests over binned features, scored at all grid search depths in one traversal.

A decision tree is represented as a single-tree forest.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from wreckoner.arrays import matrix_to_list_array, columns_to_matrix
from wreckoner.functions.features import as_doubles
from wreckoner.operators.learning.boosted_model import Bins
from wreckoner.plans.feature_sets import Features
from wreckoner.plans.grids import Hyperparameters
from wreckoner.runtime import PickledBroadcast, register_module_by_value

register_module_by_value(__name__)

ROWS_SCORED_AT_ONCE = 2_500

# An internal node's (feature, mask of bins that go left, left child). The right child is left + 1.
SplitRule = tuple[int, bytes, int]


@dataclass(frozen=True)
class Forest:
    """A forest stored as node-indexed arrays, roots first. A leaf is its own left child.

    ``stand_ins`` maps each leaf to the node that replaces it after pruning to each of ``depths``.
    ``is_stuck`` marks leaves that were eligible for splitting but had no valid split.
    """

    n_trees: int
    depths: Sequence[int]
    feature: np.ndarray
    goes_right: np.ndarray
    left_child: np.ndarray
    counts: np.ndarray
    stand_ins: np.ndarray
    is_stuck: np.ndarray

    @classmethod
    def of(
        cls,
        n_trees: int,
        counts: np.ndarray,
        splits: Mapping[int, SplitRule],
        bins: Bins,
        depths: Sequence[int],
        unsplittable_nodes: Sequence[int] = (),
    ) -> "Forest":
        """Build a forest from label ``counts`` and ``splits`` by node ID, dropping unused nodes."""
        features, left_masks, left_ids = (
            zip(*splits.values()) if splits else ((), (), ())
        )
        nodes = np.sort(
            [*range(n_trees), *left_ids, *(left_id + 1 for left_id in left_ids)]
        )
        split_indices = nodes.searchsorted(list(splits))
        left_child = np.arange(len(nodes))
        counts, max_bins = counts[nodes], int(bins.widths.max())
        feature = np.zeros_like(nodes)
        goes_right = np.zeros((len(nodes), max_bins), bool)
        padded_masks = np.frombuffer(
            b"".join(mask.ljust(max_bins, b"\0") for mask in left_masks), bool
        )
        feature[split_indices], goes_right[split_indices] = (
            features,
            ~padded_masks.reshape(-1, max_bins),
        )
        left_child[split_indices] = nodes.searchsorted(left_ids)
        leaf_maps = [
            _map_leaves_to_pruned_nodes(
                n_trees, left_child, counts.argmax(axis=1), depth
            )
            for depth in depths
        ]
        pruned_nodes = np.column_stack(leaf_maps)
        is_unsplittable = np.isin(nodes, unsplittable_nodes)
        return cls(
            n_trees,
            depths,
            feature,
            goes_right,
            left_child,
            counts,
            pruned_nodes,
            is_unsplittable,
        )

    @cached_property
    def shares(self) -> np.ndarray:
        """Class probabilities per leaf index and depth, after pruning to that depth."""
        probabilities = self.counts / np.maximum(
            self.counts.sum(axis=1, keepdims=True), 1
        )
        return probabilities.take(self.stand_ins, axis=0)

    def predict(self, binned: np.ndarray) -> dict[int, np.ndarray]:
        """Return the predicted labels for each depth, traversing each tree once per row."""
        leaves = self._leaves(binned)
        probabilities = self.shares
        if self.n_trees == 1:
            return dict(
                zip(self.depths, probabilities.argmax(axis=2).T.take(leaves[0], axis=1))
            )
        batch_predictions = []
        for start in range(0, binned.shape[1], ROWS_SCORED_AT_ONCE):
            batch_leaves = leaves[:, start : start + ROWS_SCORED_AT_ONCE]
            votes = probabilities.take(batch_leaves[0], axis=0)
            for tree_leaves in batch_leaves[1:]:
                votes += probabilities.take(tree_leaves, axis=0)
            batch_predictions.append(votes.argmax(axis=2))
        return dict(zip(self.depths, np.concatenate(batch_predictions).T))

    def _leaves(self, binned: np.ndarray) -> np.ndarray:
        """Return the leaf index each row reaches in each tree, with shape ``(n_trees, n_rows)``."""
        rows = np.arange(binned.shape[1])
        max_bins = self.goes_right.shape[1]
        offsets = self.feature * len(rows)
        leaves = np.empty((self.n_trees, len(rows)), np.intp)
        for root in range(self.n_trees):
            nodes = (self.left_child[root] + self.goes_right[root]).take(
                binned[self.feature[root]]
            )
            for _ in range(1, max(self.depths)):
                flat_indices = nodes * max_bins + binned.take(
                    offsets.take(nodes) + rows
                )
                nodes = self.left_child.take(nodes) + self.goes_right.take(flat_indices)
            leaves[root] = nodes
        return leaves


@dataclass(frozen=True)
class FittedForests:
    """Grid search forests keyed by minimum leaf size, for scoring any rows with these features."""

    features: Features
    bins: Bins
    by_size: PickledBroadcast[dict[int, Forest]]

    def predictions(self, param_grid: Sequence[Hyperparameters]) -> Column:
        """Return an array column with one predicted label per hyperparameter combination."""
        bins, broadcast_forests = self.bins, self.by_size

        @arrow_udf("array<int>")
        def predictions(*columns: pa.Array) -> pa.Array:
            binned = bins.of(columns_to_matrix(columns))
            labels_by_size = {
                size: forest.predict(binned)
                for size, forest in broadcast_forests.value.items()
            }
            labels = [
                labels_by_size[params["min_instances"]][params["max_depth"]]
                for params in param_grid
            ]
            return matrix_to_list_array(np.array(labels, np.int32).T)

        return predictions(*as_doubles(self.features))


def _map_leaves_to_pruned_nodes(
    n_trees: int, left_child: np.ndarray, labels: np.ndarray, depth: int
) -> np.ndarray:
    """Map each leaf index to the node that replaces it when the trees are pruned to ``depth``.

    As in MLlib, two sibling leaves that predict the same label are merged into their parent.
    """
    levels, nodes = [], np.arange(n_trees)
    while len(internal_nodes := nodes[left_child[nodes] != nodes]):
        levels.append(internal_nodes)
        nodes = np.concatenate(
            [left_child[internal_nodes], left_child[internal_nodes] + 1]
        )
    is_leaf = np.ones(len(left_child), dtype=bool)
    for internal_nodes in reversed(levels[:depth]):
        left = left_child[internal_nodes]
        right = left_child[internal_nodes] + 1
        is_leaf[internal_nodes] = (
            is_leaf[left] & is_leaf[right] & (labels[left] == labels[right])
        )
    leaf_map = np.arange(len(left_child))
    for internal_nodes in levels:
        merged = internal_nodes[is_leaf[internal_nodes]]
        leaf_map[left_child[merged]] = leaf_map[left_child[merged] + 1] = leaf_map[
            merged
        ]
    return leaf_map
