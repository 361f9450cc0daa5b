"""Train random forests for all minimum leaf sizes together, with one data pass per tree level.

Rows are binned, bootstrapped and cached once, using one byte per feature and per tree. Forests
share nodes until their splits diverge. Tasks build label histograms for each node's sampled
features, a shuffle aggregates them, and only the best splits are collected to the driver. Sampling,
thresholds and tie-breaking match MLlib, so each forest's predictions are identical to those of an
MLlib forest with the same hyperparameters.
"""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from functools import cache, partial
from itertools import batched, tee
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, posexplode

from wreckoner.arrays import columns_to_matrix
from wreckoner.functions.splits import SEED
from wreckoner.operators.learning.binned_forests import Forest, FittedForests, SplitRule
from wreckoner.operators.learning.boosted_model import Bins
from wreckoner.operators.learning.classifiers import (
    TREES_PER_FOREST,
    select_training_columns,
)
from wreckoner.operators.learning.examples import Examples
from wreckoner.operators.learning.forest_draws import (
    draw_bootstrap_samples,
    sample_feature_subsets,
    tree_order,
)
from wreckoner.operators.learning.tree_growth import (
    find_best_splits,
    choose_bins,
    is_unordered_feature,
)
from wreckoner.plans.feature_sets import Features
from wreckoner.runtime import PickledBroadcast, cached, register_module_by_value
from wreckoner.schema import N_LABELS

register_module_by_value(__name__)

ROWS_COUNTED_AT_ONCE = 400_000
NODES_PER_GROUP = 128

# MLlib's limit on histogram cells per pass, which determines the feature sampling order.
CELLS_PER_PASS = (256 << 20) // (8 * N_LABELS)

# For one node: candidate feature subset -> leaf sizes that need the best split on that subset.
_HistogramRequests = dict[tuple[int, ...], list[int]]

# Node id -> (feature, left bin mask) -> left child id. The right child has the next id.
_RoutingTable = dict[int, dict[tuple[int, bytes], int]]


def grow_forests(
    examples: Examples,
    features: Features,
    depths: Sequence[int],
    leaf_sizes: Sequence[int],
) -> FittedForests:
    """Fit a forest for each depth and leaf size on the training split of cached examples."""
    spark = examples.spark
    train_df = select_training_columns(examples, features, "forest")
    bins, n_bins = choose_bins(examples, features, train_df, train_df.count())
    with cached(_build_bootstrap_blocks(train_df, bins)) as blocks_df:
        totals = (
            blocks_df.select(posexplode("totals")).groupBy("pos").sum("col").collect()
        )
        roots = list(batched((total for _, total in sorted(totals)), N_LABELS))
        state = _TrainingState(spark, roots, bins, n_bins, max(depths), leaf_sizes)
        while requests := state.next_requests():
            groups = list(batched(requests.items(), NODES_PER_GROUP))
            with closing(PickledBroadcast(spark, (state.forks, groups))) as shared:
                splits_df = _choose_splits(
                    _count_labels(blocks_df, bins, shared), bins, n_bins, shared
                )
                state.split(
                    dict(
                        item
                        for (blob,) in splits_df.collect()
                        for item in pickle.loads(blob)
                    )
                )
    counts = np.array([node.counts for node in state.nodes])
    forests_by_leaf_size = {
        leaf_size: Forest.of(
            len(roots), counts, builder.inner, bins, depths, builder.stuck
        )
        for leaf_size, builder in state.growers.items()
    }
    return FittedForests(features, bins, PickledBroadcast(spark, forests_by_leaf_size))


def _build_bootstrap_blocks(train_df: DataFrame, bins: Bins) -> DataFrame:
    """Bin and bootstrap the training rows into blocks.

    Each block holds the encoded (bin, label) ``keys``, along with each tree's bootstrap weights
    (``draws``) and label counts (``totals``).
    """

    def bin_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            binned = bins.of(columns_to_matrix(batch.drop_columns("label").columns))
            keys = (binned * np.intp(N_LABELS) + batch["label"].to_numpy()).astype(
                _key_dtype(bins)
            )
            yield _encode_chunk(offset, keys)
            offset += batch.num_rows

    def count_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch["slot"].to_numpy()
            yield _encode_chunk(
                slots[0], np.bincount(slots - slots[0]).astype(np.uint8)
            )

    def build_blocks(binned: pa.Table, sampled: pa.Table) -> pa.Table:
        chunks = [
            (offset, keys.reshape(len(bins.widths), -1))
            for offset, keys in _decode_chunks(binned, _key_dtype(bins))
        ]
        row_weights = np.zeros(
            (sum(keys.shape[1] for _, keys in chunks), TREES_PER_FOREST), np.uint8
        )
        for offset, counts in _decode_chunks(sampled, np.uint8):
            row_weights.ravel()[offset : offset + len(counts)] += counts
        blocks = []
        for offset, keys in chunks:
            block_weights, labels = (
                row_weights[offset : offset + keys.shape[1]].T,
                keys[0] % N_LABELS,
            )
            totals = np.ravel(
                [np.bincount(labels, weights, N_LABELS) for weights in block_weights]
            )
            blocks.append(
                {
                    "keys": keys.tobytes(),
                    "draws": block_weights.tobytes(),
                    "totals": totals,
                }
            )
        return pa.Table.from_pylist(blocks)

    def group_by_partition(df: DataFrame, encode_fn: Callable) -> GroupedData:
        chunks_df = df.mapInArrow(encode_fn, "part int, first bigint, values binary")
        return chunks_df.repartitionById(n_partitions, "part").groupBy("part")

    # Each group is one partition of the cached examples, so its size is bounded.
    n_partitions = train_df.rdd.getNumPartitions()
    grouped_samples = group_by_partition(
        draw_bootstrap_samples(train_df, TREES_PER_FOREST, SEED), count_samples
    )
    cogrouped = group_by_partition(train_df, bin_rows).cogroup(grouped_samples)
    return cogrouped.applyInArrow(
        build_blocks, "keys binary, draws binary, totals array<double>"
    )


def _encode_chunk(first: int, values: np.ndarray) -> pa.RecordBatch:
    """Serialize ``values`` with the partition id and their starting row or slot, ``first``."""
    partition_id = np.int32([TaskContext.get().partitionId()])
    return pa.record_batch(
        {"part": partition_id, "first": [first], "values": [values.tobytes()]}
    )


def _decode_chunks(
    table: pa.Table, dtype: np.dtype
) -> Iterator[tuple[int, np.ndarray]]:
    for offset, values in zip(table["first"].to_pylist(), table["values"]):
        yield offset, np.frombuffer(values.as_buffer(), dtype)


def _key_dtype(bins: Bins) -> np.dtype:
    return np.min_scalar_type(N_LABELS * bins.widths.max() - 1)


def _coalesce_blocks(
    batches: Iterator[pa.RecordBatch], bins: Bins
) -> Iterator[list[np.ndarray]]:
    """Concatenate a task's block keys and weights so that deep nodes get enough rows per batch."""
    buffer, n_rows = [], 0
    for batch in batches:
        for keys, weights in zip(batch["keys"], batch["draws"]):
            keys = np.frombuffer(keys.as_buffer(), _key_dtype(bins)).reshape(
                len(bins.widths), -1
            )
            buffer.append(
                (
                    keys,
                    np.frombuffer(weights.as_buffer(), "u1").reshape(-1, len(keys[0])),
                )
            )
            n_rows += len(keys[0])
            if n_rows >= ROWS_COUNTED_AT_ONCE:
                yield list(map(np.hstack, zip(*buffer)))
                buffer, n_rows = [], 0
    if buffer:
        yield list(map(np.hstack, zip(*buffer)))


def _get_requested_features(requests: _HistogramRequests) -> list[int]:
    return sorted(set().union(*requests))


def _count_labels(
    blocks_df: DataFrame, bins: Bins, shared: PickledBroadcast
) -> DataFrame:
    """Count sampled rows by node, feature, bin and label, for each task and ``group_no``."""
    n_keys = (N_LABELS * bins.widths).tolist()

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (routing_table, groups), group_hists, node_hists = shared.value, [], {}
        for group in groups:
            node_features, end = {
                node: _get_requested_features(requests) for node, requests in group
            }, 0
            sizes = [
                sum(n_keys[feature] for feature in features)
                for features in node_features.values()
            ]
            group_hists.append(np.zeros(sum(sizes), np.uint32))
            for (node, features), size in zip(node_features.items(), sizes):
                node_hists[node] = features, group_hists[-1][end : (end := end + size)]
        for keys, block_weights in _coalesce_blocks(batches, bins):
            keys = list(keys)
            for root, tree_weights in enumerate(block_weights):
                for node, rows in _route_rows(
                    routing_table, keys, root, np.flatnonzero(tree_weights)
                ):
                    if node not in node_hists:
                        continue
                    (features, counts), weights = node_hists[node], tree_weights.take(
                        rows
                    ).astype(float)
                    hists = [
                        np.bincount(keys[f].take(rows), weights, n_keys[f])
                        for f in features
                    ]
                    counts += np.concatenate(hists).astype(np.uint32)
        for group_no, counts in enumerate(group_hists):
            yield pa.record_batch(
                {"group_no": [group_no], "counts": [counts.tobytes()]}
            )

    # Every task shuffles full histograms, so coalesce to one task per core.
    coalesced_df = blocks_df.drop("totals").coalesce(
        blocks_df.sparkSession.sparkContext.defaultParallelism
    )
    return coalesced_df.mapInArrow(build_histograms, "group_no bigint, counts binary")


def _route_rows(
    routing_table: _RoutingTable,
    keys: Sequence[np.ndarray],
    root: int,
    rows: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-empty node with its rows, following every split where forests diverge."""
    stack = [(root, rows)]
    while stack:
        node, rows = stack.pop()
        if not len(rows):
            continue
        yield node, rows
        for (feature, left_mask), left in routing_table.get(node, {}).items():
            row_keys = keys[feature].take(rows)
            n_leading = left_mask.index(0)
            if 1 in left_mask[n_leading:]:
                is_left = np.frombuffer(left_mask, bool).repeat(N_LABELS).take(row_keys)
            else:
                is_left = row_keys < N_LABELS * n_leading
            stack += (left, rows.compress(is_left)), (left + 1, rows.compress(~is_left))


def _choose_splits(
    partials_df: DataFrame, bins: Bins, n_bins: int, shared: PickledBroadcast
) -> DataFrame:
    """Sum each group's partial histograms and find the best ``splits`` per node and leaf size."""
    n_keys = (N_LABELS * bins.widths).tolist()

    def find_group_splits(partials: pa.Table) -> pa.Table:
        totals = sum(
            (np.frombuffer(blob.as_buffer(), np.uint32) for blob in partials["counts"]),
            0.0,
        )
        (_, groups), best_splits, end = shared.value, [], 0
        for node, requests in groups[partials["group_no"][0].as_py()]:
            counts = {
                f: totals[end : (end := end + n_keys[f])]
                for f in _get_requested_features(requests)
            }
            for subset, leaf_sizes in requests.items():
                hists = {f: counts[f].reshape(-1, N_LABELS).T for f in subset}
                for split, sizes in find_best_splits(
                    hists, bins, n_bins, leaf_sizes
                ).items():
                    best_splits += [((node, leaf_size), split) for leaf_size in sizes]
        return pa.table({"splits": [pickle.dumps(best_splits)]})

    # The histograms are small but costly to process, so Spark must not coalesce them into one task.
    n_cores = partials_df.sparkSession.sparkContext.defaultParallelism
    keyed_df = partials_df.withColumn("group_no", col("group_no").cast("int"))
    partitioned_df = keyed_df.repartitionById(n_cores, "group_no")
    return partitioned_df.groupBy("group_no").applyInArrow(
        find_group_splits, "splits binary"
    )


class _Node(NamedTuple):
    tree: int
    depth: int
    counts: Sequence[float]


@dataclass
class _ForestBuilder:
    """Training state of a single forest.

    Nodes are on the stack (``waiting``), in the current pass (``open``), already split
    (``inner``), or have no valid split (``stuck``).
    """

    subsets: Iterator[tuple[int, ...]]
    waiting: list[int]
    open: list[int] = field(default_factory=list)
    inner: dict[int, SplitRule] = field(default_factory=dict)
    stuck: list[int] = field(default_factory=list)


class _TrainingState:
    """Tracks the deduplicated nodes of all forests and which of them belong to each forest."""

    def __init__(
        self,
        spark: SparkSession,
        roots: Sequence[Sequence[float]],
        bins: Bins,
        n_bins: int,
        max_depth: int,
        leaf_sizes: Sequence[int],
    ):
        self.nodes = [_Node(tree, 0, counts) for tree, counts in enumerate(roots)]
        self.forks: _RoutingTable = {}
        self.max_depth = max_depth
        self.tree_order = cache(partial(tree_order, spark))
        self.n_cells = [
            (
                2**width - 2
                if index in bins.unordered and is_unordered_feature(width, n_bins)
                else width
            )
            for index, width in enumerate(bins.widths.tolist())
        ]
        subset_iters = tee(
            sample_feature_subsets(SEED, len(bins.widths)), len(leaf_sizes)
        )
        self.growers = {
            leaf_size: _ForestBuilder(
                subsets, list(range(len(roots) if max_depth else 0))
            )
            for leaf_size, subsets in zip(leaf_sizes, subset_iters)
        }

    def next_requests(self) -> dict[int, _HistogramRequests]:
        """Select the nodes for the next pass and sample their feature subsets."""
        requests = defaultdict(dict)
        for leaf_size, builder in self.growers.items():
            builder.open, n_cells = [], 0
            while builder.waiting:
                subset = next(builder.subsets)
                n_cells += sum(self.n_cells[feature] for feature in subset)
                if builder.open and n_cells > CELLS_PER_PASS:
                    break
                builder.open.append(builder.waiting.pop())
                requests[builder.open[-1]].setdefault(subset, []).append(leaf_size)
        return requests

    def split(self, chosen: Mapping[tuple[int, int], tuple | None]) -> None:
        """Apply the chosen splits to open nodes and push splittable children onto the stack."""
        for leaf_size, builder in self.growers.items():
            order = self.tree_order(
                frozenset(self.nodes[node].tree for node in builder.open)
            )
            for node in sorted(
                builder.open, key=lambda node: order.index(self.nodes[node].tree)
            ):
                if split := chosen.get((node, leaf_size)):
                    left = self._fork(node, *split)
                    builder.inner[node] = *split[:2], left
                    builder.waiting += filter(self._can_split, (left, left + 1))
                elif (node, leaf_size) in chosen:
                    builder.stuck.append(node)

    def _fork(
        self, node: int, feature: int, left_mask: bytes, left_counts: Sequence[float]
    ) -> int:
        """Return a split's left child id, creating both children unless another forest has them."""
        child = self.forks.setdefault(node, {}).setdefault(
            (feature, left_mask), len(self.nodes)
        )
        if child == len(self.nodes):
            tree, depth, counts = self.nodes[node]
            right_counts = tuple(
                total - n_left for total, n_left in zip(counts, left_counts)
            )
            self.nodes += _Node(tree, depth + 1, left_counts), _Node(
                tree, depth + 1, right_counts
            )
        return child

    def _can_split(self, node: int) -> bool:
        _, depth, counts = self.nodes[node]
        return depth < self.max_depth and max(counts) < sum(counts)
