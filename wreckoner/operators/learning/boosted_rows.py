"""Binned rows, indexed once per task and reused across all boosted trees."""

import math
from collections.abc import Sequence
from typing import TYPE_CHECKING

import numpy as np

from wreckoner.runtime import register_module_by_value

if TYPE_CHECKING:
    from wreckoner.operators.learning.boosted_model import Bins, Tree

register_module_by_value(__name__)

# Row chunks and joint histograms are sized to fit in a core's CPU cache.
ROWS_AT_ONCE = 24_576
MAX_JOINT_CELLS = 32_768

# A joint histogram is only faster when it has far fewer cells than there are rows.
ROWS_PER_JOINT_CELL = 8

# Bitmap cost grows with the number of nodes and octets (groups of eight categories). Above these
# limits, fall back to per-row tree traversal.
MAX_BITMAP_LEVELS = 10
MAX_BITMAP_OCTETS = 12


class BinnedRows:
    """Bin indices (n_features, n_rows), prepared for fast leaf lookup and histogram building."""

    def __init__(
        self, bins: "Bins", binned: np.ndarray, rows_at_once: int = ROWS_AT_ONCE
    ):
        self.bins = bins
        self.binned = binned
        self.n_rows = binned.shape[1]
        bounds = np.linspace(
            0, self.n_rows, math.ceil(self.n_rows / rows_at_once) + 1, dtype=int
        )
        self.stretches = list(map(slice, bounds[:-1], bounds[1:]))
        self._bitmaps = [
            _SplitBitmaps(bins, binned[:, chunk]) for chunk in self.stretches
        ]
        self._joint_bins = {}

    def locate(self, trees: Sequence["Tree"]) -> np.ndarray:
        """Return leaf indices of shape (n_trees, n_rows) at each tree's current depth."""
        leaves_by_tree = np.zeros((len(trees), self.n_rows), np.uint16)
        layouts = [_build_level_order_layout(self.bins, tree) for tree in trees]
        for chunk, bitmaps in zip(self.stretches, self._bitmaps):
            for tree, layout, leaf_indices in zip(trees, layouts, leaves_by_tree):
                if tree.height:
                    leaf_indices[chunk] = bitmaps.locate(tree, *layout)
        return leaves_by_tree

    def histograms(
        self, leaf_indices: np.ndarray, n_leaves: int, channels: np.ndarray
    ) -> np.ndarray:
        """Sum the rows' complex ``channels`` into an array (n_channels, n_cells, n_leaves).

        Scatter-adds are the most expensive step, so each one builds a joint histogram for a bundle
        of features. Its marginal sums are the per-feature histograms.
        """
        sums = np.empty((len(channels), self.bins.n_cells, 2 * n_leaves))
        max_joint_bins = (
            min(MAX_JOINT_CELLS, self.n_rows // ROWS_PER_JOINT_CELL) // n_leaves
        )
        widths = self.bins.widths.tolist()
        keys = np.empty(self.n_rows, np.intp)
        for bundle in _bundle_features(widths, max(max_joint_bins, *widths)):
            size = n_leaves * math.prod(widths[feature] for feature in bundle)
            bin_offsets = self._joint(bundle) * np.min_scalar_type(size).type(n_leaves)
            keys[:] = bin_offsets + leaf_indices
            joint = np.zeros((len(channels), size), complex)
            for channel_sums, values in zip(joint, channels):
                np.add.at(channel_sums, keys, values)
            joint = joint.view(np.float64)
            for feature in bundle[:-1]:
                joint = joint.reshape(len(channels), widths[feature], -1, 2 * n_leaves)
                sums[:, self.bins.cells(feature)] = np.ones(joint.shape[2]) @ joint
                joint = np.ones(widths[feature]) @ joint.reshape(*joint.shape[:2], -1)
            sums[:, self.bins.cells(bundle[-1])] = joint.reshape(
                len(channels), -1, 2 * n_leaves
            )
        return sums.view(complex)

    def _joint(self, bundle: tuple[int, ...]) -> np.ndarray:
        """Encode each row's bundled bins as a mixed-radix index, first feature most significant."""
        if len(bundle) == 1:
            return self.binned[bundle[0]]
        if bundle not in self._joint_bins:
            joint_bins = self.binned[bundle[0]].astype(np.uint16)
            for feature in bundle[1:]:
                joint_bins *= int(self.bins.widths[feature])
                joint_bins += self.binned[feature]
            self._joint_bins[bundle] = joint_bins
        return self._joint_bins[bundle]


class _SplitBitmaps:
    """Bitmaps of the rows each possible split sends right, to traverse a tree 64 rows at a time.

    An ordered feature has one bitmap per threshold. A categorical feature has one per subset of
    each octet of categories.
    """

    def __init__(self, bins: "Bins", binned: np.ndarray):
        self._binned, n_rows = binned, binned.shape[1]
        octets = {
            f: np.flatnonzero(np.bincount(binned[f] // 8)).tolist()
            for f in bins.unordered
        }
        self._is_worthwhile = sum(map(len, octets.values())) <= MAX_BITMAP_OCTETS
        if not self._is_worthwhile:
            return
        padded = np.zeros((len(binned), n_rows + -n_rows % 64), binned.dtype)
        padded[:, :n_rows] = binned
        self._above = np.zeros((bins.n_cells, padded.shape[1] // 64), np.uint64)
        self._among = {feature: [] for feature in octets}
        for feature, row_bins in enumerate(padded):
            bin_indices = np.arange(bins.widths[feature], dtype=binned.dtype)[:, None]
            if feature in octets:
                for octet in octets[feature]:
                    octet_bins = bin_indices[8 * octet : 8 * octet + 8]
                    unions = _compute_subset_unions(_pack_bits(row_bins == octet_bins))
                    self._among[feature].append((octet, 8 - len(octet_bins), unions))
            else:
                self._above[bins.cells(feature)][:-1] = _pack_bits(
                    row_bins > bin_indices[:-1]
                )

    def locate(
        self, tree: "Tree", nodes: np.ndarray, threshold_cells: np.ndarray
    ) -> np.ndarray:
        """Return each row's leaf index, equivalent to ``tree.locate``."""
        if not self._is_worthwhile or tree.height > MAX_BITMAP_LEVELS:
            return tree.locate(np.ascontiguousarray(self._binned))
        bitmaps = self._above.take(threshold_cells, axis=0)
        features = tree.feature[nodes]
        for feature, octets in self._among.items():
            split_indices = np.flatnonzero(features == feature)
            if len(split_indices):
                goes_right = 0
                right_bins = tree.right_bins[nodes[split_indices]]
                for octet, unused_bits, unions in octets:
                    goes_right |= unions.take(
                        right_bins[:, octet] >> unused_bits, axis=0
                    )
                bitmaps[split_indices] = goes_right

        # Overwrite each level's split bitmaps with the row masks of its right children, which are
        # stored after all the left children.
        bitmaps[0] = ~np.uint64(0)
        right_masks = np.empty((tree.height, bitmaps.shape[1]), np.uint64)
        for level, right_mask in enumerate(right_masks):
            node_rows = bitmaps[: 2**level]
            right_rows = bitmaps[2**level : 2 ** (level + 1)]
            right_rows &= node_rows
            node_rows ^= right_rows
            np.bitwise_or.reduce(right_rows, axis=0, out=right_mask)
        path_bits = np.unpackbits(
            right_masks.view(np.uint8), axis=1, count=self._binned.shape[1]
        )
        leaf_indices = path_bits[0].astype(np.min_scalar_type(2**tree.height - 1))
        for level_bits in path_bits[1:]:
            leaf_indices += leaf_indices
            leaf_indices += level_bits
        return leaf_indices


def _build_level_order_layout(
    bins: "Bins", tree: "Tree"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the internal nodes and the last histogram cell that each node's split sends left.

    Nodes are in level order, with all left children first within each level.
    """
    nodes = np.arange(2**tree.height)
    for level in range(1, tree.height):
        left = 2 * nodes[2 ** (level - 1) : 2**level]
        np.concatenate([left, left + 1], out=nodes[2**level : 2 ** (level + 1)])
    feature = tree.feature[nodes]
    right_bins = tree.right_bins.take(nodes, axis=0)
    n_left = bins.widths.max() - np.bitwise_count(right_bins).sum(axis=1, dtype=np.intp)
    return nodes, bins.starts[feature] + np.minimum(n_left, bins.widths[feature]) - 1


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    return np.packbits(flags, axis=1).view(np.uint64)


def _compute_subset_unions(bitmaps: np.ndarray) -> np.ndarray:
    """Return each subset's union, indexed by a bitmask whose top bit selects the first bitmap."""
    unions = np.zeros((2 ** len(bitmaps), bitmaps.shape[1]), np.uint64)
    for bit, bitmap in enumerate(bitmaps[::-1]):
        np.bitwise_or(unions[: 2**bit], bitmap, out=unions[2**bit : 2 ** (bit + 1)])
    return unions


def _bundle_features(widths: Sequence[int], capacity: int) -> list[tuple[int, ...]]:
    """Bundle features by first-fit decreasing, up to ``capacity`` bin combinations per bundle."""
    bundles, sizes = [], []
    for feature in sorted(range(len(widths)), key=widths.__getitem__, reverse=True):
        candidates = (
            index
            for index, size in enumerate(sizes)
            if size * widths[feature] <= capacity
        )
        index = next(candidates, len(sizes))
        if index == len(sizes):
            bundles.append(())
            sizes.append(1)
        bundles[index] += (feature,)
        sizes[index] *= widths[feature]
    return bundles
