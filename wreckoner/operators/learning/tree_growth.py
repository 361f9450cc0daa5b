"""Grow Gini decision trees for all minimum leaf sizes in one pass over the binned rows per level.

A minimum leaf size only excludes candidate splits, so the trees share nodes until their best splits
diverge. Tasks build a label histogram for each distinct node, a shuffle merges the histograms, and
only the selected splits are collected. Thresholds, tie-breaking and category ordering match MLlib,
so each tree predicts exactly like the one MLlib fits with the same hyperparameters.
"""

import pickle
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wreckoner.arrays import matrix_to_binary_array, columns_to_matrix
from wreckoner.functions.scores import label_counts
from wreckoner.operators.learning.binned_forests import Forest, FittedForests
from wreckoner.operators.learning.boosted_model import Bins
from wreckoner.operators.learning.classifiers import (
    get_required_bins,
    select_training_columns,
)
from wreckoner.operators.learning.examples import Examples
from wreckoner.operators.learning.tree_cuts import find_continuous_thresholds
from wreckoner.plans.feature_sets import Features
from wreckoner.runtime import PickledBroadcast, cached, register_module_by_value
from wreckoner.schema import N_LABELS

register_module_by_value(__name__)

NODES_PER_GROUP = 16


class _Split(NamedTuple):
    """A split's feature index, mask of bins routed left, and label counts of the left child."""

    feature: int
    goes_left: bytes
    left_counts: tuple[float, ...]


@dataclass
class _Node:
    """A node shared by the trees for ``leaf_sizes``, with its label counts and their splits."""

    counts: np.ndarray
    leaf_sizes: Sequence[int]
    forks: list[tuple[_Split, "_Node", "_Node"]] = field(default_factory=list)
    stuck_sizes: Sequence[int] = ()


class _Level(NamedTuple):
    """Routing tables for one level: each active node's ``splits``, and each split's child per bin.

    -1 marks a missing split, or a child that will not be split further.
    """

    splits: np.ndarray
    feature: np.ndarray
    children: np.ndarray


def grow_trees(
    examples: Examples,
    features: Features,
    depths: Sequence[int],
    leaf_sizes: Sequence[int],
) -> FittedForests:
    """Fit a tree for each depth and minimum leaf size on the training split of cached examples."""
    training_df = select_training_columns(examples, features, "tree")
    root = _Node(
        np.array(training_df.agg(label_counts()).first()[0], float), leaf_sizes
    )
    bins, n_bins = choose_bins(examples, features, training_df, int(root.counts.sum()))

    def bin_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            binned = bins.of(columns_to_matrix(batch.drop_columns("label").columns))
            labels = batch["label"].to_numpy().astype(np.uint8)
            yield pa.record_batch(
                {"binned": [binned.tobytes()], "labels": [labels.tobytes()]}
            )

    with cached(
        training_df.mapInArrow(bin_and_pack, "binned binary, labels binary")
    ) as packed_df:
        levels, nodes = [], [root]
        while nodes and len(levels) < max(depths):
            node_leaf_sizes = [node.leaf_sizes for node in nodes]
            histograms_df = _count_labels(packed_df, bins, levels, len(nodes))
            for node_id, splits in _choose_splits(
                histograms_df, bins, n_bins, node_leaf_sizes
            ).collect():
                _fork(nodes[node_id], pickle.loads(splits))
            level, nodes = _expand_nodes(nodes, bins)
            levels.append(level)
    trees_by_leaf_size = {
        size: _build_tree(root, size, bins, depths) for size in leaf_sizes
    }
    return FittedForests(
        features, bins, PickledBroadcast(examples.spark, trees_by_leaf_size)
    )


def choose_bins(
    examples: Examples, features: Features, training_df: DataFrame, n_rows: int
) -> tuple[Bins, int]:
    """Return MLlib's bins for the ``n_rows`` training rows, and its per-feature bin limit."""
    if not n_rows:
        raise ValueError("there are no training rows")
    n_bins = min(get_required_bins(examples, features), n_rows)
    categorical = {
        name: np.arange(n - 1) for name in features if (n := examples.levels(name))
    }
    thresholds = categorical | find_continuous_thresholds(
        training_df.drop("label", *categorical), n_rows, n_bins
    )
    return (
        Bins(
            [thresholds[name] for name in features],
            list(map(features.index, categorical)),
        ),
        n_bins,
    )


def _count_labels(
    packed_df: DataFrame, bins: Bins, levels: Sequence[_Level], n_nodes: int
) -> DataFrame:
    """Return partial row ``counts`` by label and feature bin, per task and active ``node_no``."""

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n_nodes, N_LABELS * bins.n_cells), np.int64)
        for batch in batches:
            for packed_bins, packed_labels in zip(*batch.columns):
                labels = np.frombuffer(packed_labels.as_buffer(), np.uint8)
                binned = np.frombuffer(packed_bins.as_buffer(), bins.dtype).reshape(
                    -1, len(labels)
                )
                row_ids, node_ids = _route_rows(binned, levels)
                offsets = (node_ids * N_LABELS + labels.take(row_ids)) * bins.n_cells
                for start, row_bins in zip(bins.starts, binned):
                    np.add.at(
                        counts.ravel()[start:], offsets + row_bins.take(row_ids), 1
                    )
        nonempty_nodes = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            {
                "node_no": nonempty_nodes,
                "counts": matrix_to_binary_array(counts[nonempty_nodes]),
            }
        )

    # Every task emits full histograms, so coalesce to one task per core to limit the shuffle.
    coalesced_df = packed_df.coalesce(
        packed_df.sparkSession.sparkContext.defaultParallelism
    )
    return coalesced_df.mapInArrow(build_histograms, "node_no bigint, counts binary")


def _route_rows(
    binned: np.ndarray, levels: Sequence[_Level]
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each row with the active nodes it reaches, following every split where trees diverge."""
    n_rows = binned.shape[1]
    row_ids = np.arange(n_rows)
    node_ids = np.zeros(n_rows, np.intp)
    for level in levels:
        assignments = []
        for splits in level.splits:
            has_split = splits.take(node_ids) >= 0
            row_ids = row_ids[has_split]
            node_ids = node_ids[has_split]
            split_ids = splits.take(node_ids)
            row_bins = binned.take(level.feature.take(split_ids) * n_rows + row_ids)
            children = level.children.take(
                split_ids * level.children.shape[1] + row_bins
            )
            assignments.append((row_ids[children >= 0], children[children >= 0]))
        row_ids, node_ids = map(np.concatenate, zip(*assignments))
    return row_ids, node_ids


def _choose_splits(
    histograms_df: DataFrame,
    bins: Bins,
    n_bins: int,
    node_leaf_sizes: Sequence[Sequence[int]],
) -> DataFrame:
    """Merge each node's partial histograms and select the best ``splits`` for its leaf sizes."""

    def choose_group_splits(group: pa.Table) -> pa.Table:
        totals = {}
        for node_id, counts in zip(group["node_no"].to_pylist(), group["counts"]):
            totals[node_id] = totals.get(node_id, 0.0) + np.frombuffer(
                counts.as_buffer(), np.int64
            )
        splits = []
        for node_id, counts in totals.items():
            by_feature = dict(
                enumerate(np.hsplit(counts.reshape(N_LABELS, -1), bins.starts[1:]))
            )
            splits.append(
                pickle.dumps(
                    find_best_splits(by_feature, bins, n_bins, node_leaf_sizes[node_id])
                )
            )
        return pa.table({"node_no": list(totals), "splits": splits})

    keyed_df = histograms_df.withColumn(
        "group_no", expr(f"node_no div {NODES_PER_GROUP}")
    )
    return keyed_df.groupBy("group_no").applyInArrow(
        choose_group_splits, "node_no bigint, splits binary"
    )


def find_best_splits(
    counts: Mapping[int, np.ndarray], bins: Bins, n_bins: int, leaf_sizes: Sequence[int]
) -> dict[tuple | None, list[int]]:
    """Map each best split, as a tuple of ``_Split`` fields, to the leaf sizes that select it.

    ``counts`` holds a node's label-by-bin histogram for each candidate feature. Ties go to the
    first split. Leaf sizes with no valid split, not even one with zero gain, are listed under None.
    """
    features, histograms = zip(*counts.items())
    candidates = [
        _enumerate_candidate_splits(hist, index in bins.unordered, n_bins)
        for index, hist in counts.items()
    ]
    total = histograms[0].sum(axis=1, keepdims=True)
    left = np.hstack(
        [hist @ goes_left.T for hist, goes_left in zip(histograms, candidates)]
    )
    gains, min_child_sizes = gini(total), total.sum()
    for child_counts in (left, total - left):
        gains = gains - child_counts.sum(axis=0) / total.sum() * gini(child_counts)
        min_child_sizes = np.minimum(min_child_sizes, child_counts.sum(axis=0))

    ends = np.cumsum(list(map(len, candidates)))
    best_splits = {}
    for size in leaf_sizes:
        valid_gains = gains * (min_child_sizes >= size)
        if valid_gains.max(initial=0) > 0:
            best = valid_gains.argmax()
            feature_pos = np.searchsorted(ends, best, side="right")
            feature, goes_left = (
                features[feature_pos],
                candidates[feature_pos][best - ends[feature_pos]].tobytes(),
            )
            best_splits.setdefault(
                (feature, goes_left, tuple(left[:, best].tolist())), []
            ).append(size)
        elif not (gains[min_child_sizes >= size] == 0).any():
            best_splits.setdefault(None, []).append(size)
    return best_splits


def is_unordered_feature(n_categories: int, n_bins: int) -> bool:
    """Return whether a categorical feature has few enough categories to try every subset split."""
    return 2 ** (n_categories - 1) - 1 <= n_bins // 2


def _enumerate_candidate_splits(
    counts: np.ndarray, is_categorical: bool, n_bins: int
) -> np.ndarray:
    """Return a feature's candidate splits, each as a mask of the bins routed left.

    Low-cardinality categorical features use every subset split. Other categorical features have
    their categories ordered by impurity.
    """
    n_feature_bins = counts.shape[1]
    ranks = np.arange(n_feature_bins)
    if is_categorical and is_unordered_feature(n_feature_bins, n_bins):
        return (np.arange(1, 2 ** (n_feature_bins - 1))[:, None] >> ranks) & 1 == 1
    if is_categorical:
        impurities = np.where(counts.any(axis=0), gini(counts), np.inf)
        ranks = impurities.argsort(kind="stable").argsort()
    return ranks <= np.arange(n_feature_bins - 1)[:, None]


def gini(counts: np.ndarray) -> np.ndarray:
    """Compute the Gini impurity of each column of label counts."""
    proportions = counts / np.maximum(counts.sum(axis=0), 1)
    return np.subtract.reduce(proportions * proportions, axis=0, initial=1.0)


def _fork(node: _Node, splits: dict[tuple | None, list[int]]) -> None:
    node.stuck_sizes = splits.pop(None, ())
    for fields, leaf_sizes in splits.items():
        split = _Split(*fields)
        left = np.array(split.left_counts)
        node.forks.append(
            (split, _Node(left, leaf_sizes), _Node(node.counts - left, leaf_sizes))
        )


def _expand_nodes(nodes: Sequence[_Node], bins: Bins) -> tuple[_Level, list[_Node]]:
    """Return the routing tables for ``nodes``, and their impure children to split next."""
    splits = np.full((max(len(node.forks) for node in nodes), len(nodes)), -1)
    features, children, next_nodes = [], [], []
    for node_id, node in enumerate(nodes):
        for split_index, (split, *child_nodes) in enumerate(node.forks):
            splits[split_index, node_id] = len(features)
            features.append(split.feature)
            children.append(np.full(bins.widths.max(), -1))
            goes_left = np.frombuffer(split.goes_left, bool)
            for child, bin_mask in zip(child_nodes, (goes_left, ~goes_left)):
                if np.count_nonzero(child.counts) > 1:
                    children[-1][np.flatnonzero(bin_mask)] = len(next_nodes)
                    next_nodes.append(child)
    return _Level(splits, np.array(features), np.array(children)), next_nodes


def _build_tree(
    root: _Node, leaf_size: int, bins: Bins, depths: Sequence[int]
) -> Forest:
    """Extract the tree for one minimum leaf size, to be evaluated at each of ``depths``."""
    nodes, internal_nodes = [root], {}
    for node_id, node in enumerate(nodes):
        for split, left, right in node.forks:
            if leaf_size in left.leaf_sizes:
                internal_nodes[node_id] = split.feature, split.goes_left, len(nodes)
                nodes += left, right
    unsplittable_ids = [
        node_id for node_id, node in enumerate(nodes) if leaf_size in node.stuck_sizes
    ]
    return Forest.of(
        1,
        np.array([node.counts for node in nodes]),
        internal_nodes,
        bins,
        depths,
        unsplittable_ids,
    )
