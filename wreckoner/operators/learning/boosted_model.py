"""A boosted model, and the array arithmetic that the tasks of ``boosting`` do with it.

The loss is softmax cross-entropy. Each round adds one tree whose leaves hold a step for each of
the four labels. Arrays over rows have the rows on their last axis.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from wreckoner.operators.learning.boosted_rows import BinnedRows
from wreckoner.runtime import register_module_by_value
from wreckoner.schema import N_LABELS

register_module_by_value(__name__)

L2_PENALTY = 1.0
MIN_CHILD_WEIGHT = 1.0
MIN_GAIN = 1e-6

# Multiples of this add up exactly, so a model does not depend on the order or grouping of rows.
_QUANTIZATION_STEP = 2.0**-16

# Its exponential is exactly 1 too, but zeros among other numbers make ``np.exp`` much slower.
_ALMOST_ZERO = 2.0**-54


class Bins:
    """The bins of each feature. Laid end to end, they are the cells of a histogram."""

    def __init__(self, cuts: Sequence[np.ndarray], unordered: Sequence[int]):
        self.cuts, self.unordered = cuts, unordered
        self.widths = np.array([len(feature_cuts) + 1 for feature_cuts in cuts])
        self.starts = np.cumsum(self.widths) - self.widths
        self.n_cells = int(self.widths.sum())
        self.dtype = np.min_scalar_type(self.widths.max())
        self.columns = list(range(len(cuts)))

    def only(self, columns: list[int]) -> "Bins":
        """The bins of some features, which pick their ``columns`` from rows binned for all."""
        unordered = [
            place for place, column in enumerate(columns) if column in self.unordered
        ]
        chosen = Bins([self.cuts[column] for column in columns], unordered)
        chosen.dtype, chosen.columns = self.dtype, columns
        return chosen

    def cells(self, feature: int) -> slice:
        """Where one feature's bins lie in a histogram."""
        return slice(self.starts[feature], self.starts[feature] + self.widths[feature])

    def of(self, values: np.ndarray) -> np.ndarray:
        """The bin numbers, features by rows, of a matrix of rows by features."""
        return np.array(
            list(map(np.searchsorted, self.cuts, values.T)), dtype=self.dtype
        )


class Tree:
    """Node 1 is the root, and node n has the children 2n and 2n + 1.

    A node without a split sends every row left, so all rows end on the lowest level. ``steps``
    holds the step for each label and place on that level; until the tree is finished, an estimate.
    """

    def __init__(self, depth: int, bins: Bins):
        self.height = 0
        self.open_nodes = np.ones(1, dtype=np.intp)
        self.feature = np.zeros(2**depth, dtype=np.uint16)
        self.right_bins = np.packbits(
            np.zeros((2**depth, bins.widths.max()), dtype=bool), axis=1
        )
        self.steps = np.zeros((N_LABELS, 1), dtype=np.float32)

    def locate(self, binned: np.ndarray) -> np.ndarray:
        """Each row's place on the lowest level grown so far, from 0."""
        n_rows = binned.shape[1]
        if not self.height:
            return np.zeros(n_rows, dtype=np.intp)
        goes_right = np.unpackbits(self.right_bins[: 2**self.height], axis=1)
        offsets = self.feature.astype(np.intp) * n_rows
        rows = np.arange(n_rows)
        narrow = np.min_scalar_type(goes_right.size)
        nodes = (2 + goes_right[1].astype(narrow)).take(binned[self.feature[1]])
        for _ in range(1, self.height):
            positions = offsets.take(nodes)
            positions += rows
            nodes += nodes + goes_right.take(
                nodes * goes_right.shape[1] + binned.take(positions)
            )
        return (nodes - 2**self.height).astype(np.intp)

    def fit_steps(
        self, residuals: np.ndarray, curvatures: np.ndarray, rate: float
    ) -> None:
        """Take a Newton step at each place, from the sums over its rows."""
        self.steps = np.float32(rate * residuals / (curvatures + L2_PENALTY))

    def add_level(self, splits: "Splits", sums: np.ndarray, rate: float) -> None:
        """Split the open nodes, whose level has these ``sums``, and estimate the new steps."""
        self.feature[self.open_nodes] = splits.feature
        self.right_bins[self.open_nodes] = splits.right_bins
        places = self.open_nodes - 2**self.height
        residuals, curvatures = np.stack([sums, np.zeros_like(sums)], axis=-1)
        residuals[:, places] = splits.residuals.transpose(1, 0, 2)
        shares = splits.weights / np.maximum(
            splits.weights.sum(axis=1, keepdims=True), _QUANTIZATION_STEP
        )
        curvatures[:, places] = curvatures[:, places, :1] * shares
        self.fit_steps(
            residuals.reshape(N_LABELS, -1), curvatures.reshape(N_LABELS, -1), rate
        )
        self.open_nodes = (2 * self.open_nodes[:, None] + [0, 1])[splits.opens]
        self.height += 1


class Splits(NamedTuple):
    """Per open node its split, and for both children their sums and whether to split them too."""

    feature: np.ndarray
    right_bins: np.ndarray
    residuals: np.ndarray
    weights: np.ndarray
    opens: np.ndarray


@dataclass
class BoostedModel:
    """``finished`` trees predict; ``grown`` ones await their leaves; ``growing`` ones, levels."""

    bins: Bins
    max_depth: int
    learning_rate: float
    finished: list[Tree] = field(default_factory=list)
    grown: list[Tree] = field(default_factory=list)
    growing: list[Tree] = field(default_factory=list)

    def advance(self, splits: tuple[np.ndarray, ...], leaf_sums: np.ndarray) -> None:
        """Apply the outcome of one pass over the rows."""
        leaf_sums = leaf_sums.reshape(2, N_LABELS, -1)
        for tree in self.grown + self.growing:
            n_places, n_open = 2**tree.height, len(tree.open_nodes)
            sums = leaf_sums[..., :n_places]
            leaf_sums = leaf_sums[..., n_places:]
            if tree.height == self.max_depth:
                tree.fit_steps(*sums, self.learning_rate)
            else:
                own, splits = zip(*((part[:n_open], part[n_open:]) for part in splits))
                tree.add_level(Splits(*own), sums, self.learning_rate)
        self.finished += self.grown
        self.grown = [tree for tree in self.growing if tree.height == self.max_depth]
        self.growing = [tree for tree in self.growing if tree.height < self.max_depth]


def add_tree_margins(
    margins: np.ndarray, trees: Sequence[Tree], rows: BinnedRows | np.ndarray
) -> np.ndarray:
    """``margins``, labels by rows, plus the steps that finished trees take for binned rows."""
    if isinstance(rows, np.ndarray):
        located = [tree.locate(rows) for tree in trees]
        stretches = [slice(None)]
    else:
        located = rows.locate(trees)
        stretches = rows.stretches
    by_row = margins.T.copy()
    steps = [tree.steps.T.copy() for tree in trees]
    for stretch in stretches:
        for own, places in zip(steps, located):
            by_row[stretch] += own.take(places[stretch], axis=0)
    return by_row.T


def margins_to_probabilities(margins: np.ndarray, unit: float = 1.0) -> np.ndarray:
    """The probabilities, labels by rows, that margins stand for, as multiples of ``unit``."""
    margins = np.ascontiguousarray(margins)
    gaps = margins - margins.max(axis=0)
    gaps += _ALMOST_ZERO
    odds = np.exp(gaps, dtype=np.float64)
    return np.divide(odds, odds.sum(axis=0) * unit, out=odds)


def compute_partial_sums(
    model: BoostedModel,
    rows: BinnedRows | np.ndarray,
    labels: np.ndarray,
    margins: np.ndarray,
    copies: np.ndarray | int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """What binned rows add to the histograms of all open nodes, and to unfinished trees' leaves.

    Each tree sees the gradients after the steps of all trees before it. A histogram's channels are
    the residuals of all labels but the last, which is minus their sum, and the rows' weight, which
    is their mean curvature. Each row counts as often as ``copies`` says.
    """
    if isinstance(rows, np.ndarray):
        rows = BinnedRows(model.bins, rows)
    copies, n_cells = np.broadcast_to(copies, labels.shape), model.bins.n_cells
    gradients = [
        _Gradients(labels[at], margins[:, at], copies[at]) for at in rows.stretches
    ]
    unfinished = model.grown + model.growing
    n_open = sum(len(tree.open_nodes) for tree in model.growing)
    histograms = np.empty((N_LABELS, n_open, n_cells))
    leaves = np.zeros((2 * N_LABELS, sum(2**tree.height for tree in unfinished)))

    # Two channels travel as the parts of one complex number, which halves the scattered additions.
    pairs = np.empty((N_LABELS // 2, len(labels)), complex)
    places_before = nodes_before = 0
    for tree, places in zip(unfinished, rows.locate(unfinished)):
        n_places = 2**tree.height
        is_open = tree.height < model.max_depth and len(tree.open_nodes)
        totals = leaves[:, places_before : places_before + n_places]
        places_before += n_places
        not_in_histograms = slice(N_LABELS - 1, -1) if is_open else slice(None)
        for stretch, own in zip(rows.stretches, gradients):
            residuals, curvatures = own.in_quanta()
            derivatives = (*residuals, *curvatures)
            keys = places[stretch].astype(np.intp)
            for sums, values in zip(
                totals[not_in_histograms], derivatives[not_in_histograms]
            ):
                np.add.at(sums, keys, values)
            if is_open:
                channels = *residuals[:-1], curvatures.sum(axis=0)
                for pair, real, imag in zip(
                    pairs[:, stretch], channels[0::2], channels[1::2]
                ):
                    pair.real, pair.imag = real, imag
            if tree.height:
                own.margins += tree.steps.take(keys, axis=1, mode="wrap")
        if is_open:
            sums = rows.histograms(places, n_places, pairs)
            whole = sums[:, model.bins.cells(0)].sum(axis=1)
            *residuals, curvatures = (
                part for pair in whole for part in (pair.real, pair.imag)
            )
            totals[: N_LABELS - 1] = residuals
            totals[-1] = curvatures - totals[N_LABELS:-1].sum(axis=0)
            sums = sums.take(tree.open_nodes - n_places, axis=2).transpose(0, 2, 1)
            nodes = slice(nodes_before, nodes_before + len(tree.open_nodes))
            histograms[0::2, nodes], histograms[1::2, nodes] = sums.real, sums.imag
            nodes_before = nodes.stop
    histograms[:-1] *= _QUANTIZATION_STEP
    histograms[-1] *= _QUANTIZATION_STEP / N_LABELS
    return histograms.reshape(N_LABELS, -1), leaves * _QUANTIZATION_STEP


class _Gradients:
    """The derivatives of the loss for some rows, at ``margins`` that move from tree to tree."""

    def __init__(self, labels: np.ndarray, margins: np.ndarray, copies: np.ndarray):
        self.margins = margins.copy()
        self._is_label = (np.arange(N_LABELS, dtype=np.uint8)[:, None] == labels) * (
            1 / _QUANTIZATION_STEP
        )
        self._copies = copies.astype(np.float64) if (copies != 1).any() else None

    def in_quanta(self) -> tuple[np.ndarray, np.ndarray]:
        """Residuals and curvatures, labels by rows, as whole numbers of quanta."""
        chances = margins_to_probabilities(self.margins, _QUANTIZATION_STEP)
        curvatures = 1 / _QUANTIZATION_STEP - chances
        curvatures *= chances
        curvatures *= 2 * _QUANTIZATION_STEP
        np.rint(curvatures, out=curvatures)
        residuals = np.rint(
            np.subtract(self._is_label, chances, out=chances), out=chances
        )
        if self._copies is not None:
            residuals *= self._copies
            curvatures *= self._copies
        return residuals, curvatures


def find_best_splits(bins: Bins, histograms: np.ndarray) -> tuple[np.ndarray, ...]:
    """From the histograms of all rows, the fields of ``Splits`` for all open nodes."""
    sums = histograms.reshape(
        N_LABELS, histograms.size // N_LABELS // bins.n_cells, bins.n_cells
    )
    total = sums[:, :, bins.cells(0)].sum(axis=2, keepdims=True)

    orders = {}
    for index in bins.unordered:
        cells = bins.cells(index)
        orders[index] = _order_categories(sums[:, :, cells], total)
        sums[:, :, cells] = np.take_along_axis(
            sums[:, :, cells], orders[index][None], axis=2
        )

    feature_of_cell = np.repeat(np.arange(len(bins.widths)), bins.widths)
    sums[:, :, bins.starts[1:]] -= total
    left = sums.cumsum(axis=2)
    right = total - left
    gains = _loss_reduction(left) + _loss_reduction(right) - _loss_reduction(total)
    gains[np.minimum(left[-1], right[-1]) < MIN_CHILD_WEIGHT] = 0

    best = (np.arange(len(gains)), gains.argmax(axis=1))
    feature = feature_of_cell[best[1]]
    is_split = (gains[best] > MIN_GAIN)[:, None]
    places = np.tile(np.arange(bins.widths.max()), (len(gains), 1))
    for index, order in orders.items():
        places[feature == index, : bins.widths[index]] = order[
            feature == index
        ].argsort(axis=1)
    goes_right = is_split & (places > (best[1] - bins.starts[feature])[:, None])
    to_the_right = right[:, *best] * is_split.T
    children = np.stack([total[:, :, 0] - to_the_right, to_the_right], axis=-1)
    residuals = _expand_residuals(children).transpose(1, 0, 2)
    weights = children[-1]
    opens = is_split & (weights >= 2 * MIN_CHILD_WEIGHT)
    return feature, np.packbits(goes_right, axis=1), residuals, weights, opens


def _expand_residuals(sums: np.ndarray) -> np.ndarray:
    return np.concatenate([sums[:-1], [-sums[:-1].sum(axis=0)]])


def _order_categories(sums: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Per node, the categories by their step for the label on which they differ most."""
    residuals = _expand_residuals(sums)
    weights = sums[-1]
    mean_step = residuals.sum(axis=2, keepdims=True) / (total[-1] + L2_PENALTY)
    surplus = residuals - mean_step * weights
    steps = surplus / (weights + L2_PENALTY)
    label = (surplus * steps).sum(axis=2).argmax(axis=0)
    return steps[label, np.arange(len(label))].argsort(axis=1, kind="stable")


def _loss_reduction(sums: np.ndarray) -> np.ndarray:
    """How much a Newton step on rows with these channel sums lowers the loss, up to a factor."""
    squares = (
        np.einsum("knc,knc->nc", sums[:-1], sums[:-1]) + sums[:-1].sum(axis=0) ** 2
    )
    return squares / (sums[-1] + L2_PENALTY)
