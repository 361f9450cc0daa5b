"""Convert trees and forests from a grid search to MLlib models without rescanning the data."""

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from wreckoner.operators.learning.binned_forests import Forest, FittedForests
from wreckoner.operators.learning.boosted_model import Bins
from wreckoner.operators.learning.tree_growth import gini
from wreckoner.schema import N_LABELS
from wreckoner.sources.model_files import TreeModel, copy_model_with_trees

_LEAF_FIELDS = {"gain": -1.0, "leftChild": -1, "rightChild": -1, "split": (-1, [], -1)}


def to_mllib_model(
    spark: SparkSession, forests: FittedForests, estimator: Estimator
) -> TreeModel:
    """Build the model that ``estimator`` would fit on the training data of ``forests``."""
    forest = forests.by_size.value[estimator.getMinInstancesPerNode()]
    trees = _serialize_trees(forest, forests.bins, estimator.getMaxDepth())
    # A model's params and dimensions can only be set by fitting, so fit on a single dummy row.
    zero_vector = array_to_vector(lit([0.0] * len(forests.features))).alias("features")
    dummy_df = spark.range(1, numPartitions=1).select(
        lit(N_LABELS - 1).alias("label"), zero_vector
    )
    return copy_model_with_trees(spark, estimator.fit(dummy_df), trees)


def _serialize_trees(forest: Forest, bins: Bins, max_depth: int) -> list[list[dict]]:
    """Serialize trees to ``max_depth`` in MLlib's format: preorder, redundant leaves merged."""
    effective_nodes = forest.stand_ins[:, forest.depths.index(max_depth)]
    impurities = gini(forest.counts.T)
    n_samples = forest.counts.sum(axis=1)

    def add_subtree(nodes: list[dict], node_idx: int, depth: int) -> int:
        node = {
            "id": len(nodes),
            "prediction": float(forest.counts[node_idx].argmax()),
            "impurity": (
                -1.0
                if forest.is_stuck[node_idx] and depth < max_depth
                else impurities[node_idx]
            ),
            "impurityStats": forest.counts[node_idx],
            "rawCount": int(n_samples[node_idx]),
            **_LEAF_FIELDS,
        }
        nodes.append(node)
        left = forest.left_child[node_idx]
        if effective_nodes[left] != node_idx:
            node.update(
                gain=impurities[node_idx],
                split=_serialize_split(forest, bins, node_idx),
            )
            for side, child in ("leftChild", left), ("rightChild", left + 1):
                node["gain"] -= (
                    n_samples[child] / n_samples[node_idx] * impurities[child]
                )
                node[side] = add_subtree(nodes, child, depth + 1)
        return node["id"]

    trees = [[] for _ in range(forest.n_trees)]
    for root, nodes in enumerate(trees):
        add_subtree(nodes, root, 0)
    return trees


def _serialize_split(
    forest: Forest, bins: Bins, node_idx: int
) -> tuple[int, list[float], int]:
    """Serialize a node's split in MLlib's format.

    Returns ``(feature, left_categories, n_categories)`` for a categorical split, or
    ``(feature, [threshold], -1)`` for a continuous one.
    """
    feature = int(forest.feature[node_idx])
    n_bins = int(bins.widths[feature])
    (left_bins,) = (~forest.goes_right[node_idx, :n_bins]).nonzero()
    if feature in bins.unordered:
        return feature, left_bins.astype(float).tolist(), n_bins
    return feature, [bins.cuts[feature][left_bins[-1]]], -1
