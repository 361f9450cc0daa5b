"""Test predicting at multiple depths in a single traversal, using hand-built trees."""

import numpy as np

from wreckoner.operators.learning import binned_forests
from wreckoner.operators.learning.binned_forests import Forest
from wreckoner.operators.learning.boosted_model import Bins

BINS = Bins([np.array([0.5]), np.arange(2)], [1])
BINNED_ROWS = BINS.of(np.array([[0.5, 0], [-np.inf, 1], [0.6, 0], [7, 1], [np.inf, 2]]))


def predict_by_depth(forest):
    return {
        depth: labels.tolist() for depth, labels in forest.predict(BINNED_ROWS).items()
    }


def test_single_tree_predicts_at_each_depth():
    counts = np.array(
        [[5, 4, 3, 0], [5, 0, 0, 0], [0, 4, 3, 0], [0, 4, 0, 0], [0, 0, 3, 0]]
    )
    tree = Forest.of(
        1, counts, {0: (0, b"\1\0", 1), 2: (1, b"\1\0\1", 3)}, BINS, (0, 1, 5)
    )
    assert predict_by_depth(tree) == {
        0: [0] * 5,
        1: [0, 0, 1, 1, 1],
        5: [0, 0, 1, 2, 1],
    }


def test_leaves_with_same_prediction_use_parent_class_probabilities(monkeypatch):
    monkeypatch.setattr(binned_forests, "ROWS_SCORED_AT_ONCE", 2)
    counts = np.array([[13, 7], [11, 9], [5, 0], [8, 7], [1, 9], [10, 0]])
    forest = Forest.of(2, counts, {0: (0, b"\1\0", 2), 1: (0, b"\1\0", 4)}, BINS, (1,))
    assert predict_by_depth(forest) == {1: [1, 1, 0, 0, 0]}
