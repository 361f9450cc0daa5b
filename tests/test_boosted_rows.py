"""Test bitmap traversal and joint histograms against naive per-row and per-feature references."""

import numpy as np
import pytest

from wreckoner.operators.learning.boosted_model import (
    Bins,
    Tree,
    margins_to_probabilities,
)
from wreckoner.operators.learning.boosted_rows import BinnedRows


def random_binned_rows(rng, n_rows, n_categories):
    bins_per_feature = [32, 2, n_categories, 1, 17, 3, 2, 2]
    bins = Bins([np.arange(n_bins - 1) for n_bins in bins_per_feature], [2, 5])
    return bins, bins.of(
        rng.integers(0, bins_per_feature, (n_rows, len(bins_per_feature)))
    )


def random_tree(rng, bins, max_depth, height):
    tree = Tree(max_depth, bins)
    n_bins = bins.widths.max()
    tree.height, tree.feature[:] = height, rng.integers(
        0, len(bins.widths), 2**max_depth
    )
    goes_right = np.arange(n_bins) > rng.integers(0, bins.widths[tree.feature])[:, None]
    is_categorical = np.isin(tree.feature, bins.unordered)
    goes_right[is_categorical] = rng.random((is_categorical.sum(), n_bins)) < 0.5
    goes_right[rng.random(2**max_depth) < 0.1] = False
    tree.right_bins = np.packbits(goes_right, axis=1)
    return tree


@pytest.mark.parametrize("n_rows", [0, 1, 64, 1001])
@pytest.mark.parametrize("n_categories", [8, 49, 300])
def test_bitmap_traversal_matches_per_row_traversal(n_rows, n_categories):
    rng = np.random.default_rng(1)
    bins, binned = random_binned_rows(rng, n_rows, n_categories)
    trees = [random_tree(rng, bins, 12, height) for height in range(13)]
    node_indices = BinnedRows(bins, binned, rows_at_once=400).locate(trees)
    assert np.array_equal(node_indices, [tree.locate(binned) for tree in trees])


@pytest.mark.parametrize("n_places", [1, 8, 256])
@pytest.mark.parametrize(
    "n_rows, n_categories", [(1, 49), (2048, 8), (300_000, 49), (9000, 300)]
)
def test_joint_histograms_match_per_feature_sums(n_places, n_rows, n_categories):
    rng = np.random.default_rng(2)
    bins, binned = random_binned_rows(rng, n_rows, n_categories)
    node_indices = rng.integers(0, n_places, n_rows, dtype=np.uint16)
    channels = rng.integers(-(2**30), 2**30, (2, n_rows, 2)) @ [1, 1j]
    expected = np.zeros((2, bins.n_cells, n_places), complex)
    for offset, row_bins in zip(bins.starts, binned):
        for sums, values in zip(expected, channels):
            np.add.at(sums, (offset + row_bins, node_indices), values)
    assert np.array_equal(
        BinnedRows(bins, binned).histograms(node_indices, n_places, channels), expected
    )


def test_probabilities_match_reference_softmax_exactly():
    margins = np.random.default_rng(3).normal(0, 5, (4, 10_000)).astype(np.float32)
    margins[:, 0] = 0
    exp_margins = np.exp(margins - margins.max(axis=0), dtype=np.float64)
    assert np.array_equal(
        margins_to_probabilities(margins), exp_margins / exp_margins.sum(axis=0)
    )
    assert np.array_equal(
        margins_to_probabilities(margins, 2.0**-16),
        exp_margins / exp_margins.sum(axis=0) * 2**16,
    )
