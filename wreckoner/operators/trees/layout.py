"""Derive each node's position in its tree from the pre-order numbering alone.

Traversing a tree requires one join per level. In pre-order, running counts give the same results:

* Every internal node adds one pending subtree, and every leaf completes one. So the number of left
  turns on the path to a node equals the preceding internal nodes minus the preceding leaves.
* A node and its chain of right children form a *right spine*. Its nodes have the same number of
  left turns, and it ends at the first leaf with that number.
* Depth increases by one after an internal node. After a leaf, it decreases by the number of
  internal nodes on the leaf's spine.

All counts share one shuffle by tree. Trees too large for one task are scanned in segments.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lag, row_number, when

from wreckoner.operators.running import scan_numbered_groups, with_preceding

TREE_KEYS = ["model_id", "tree_no"]


def is_leaf() -> Column:
    """Return whether a saved node has no children."""
    return col("left_child") == -1


def is_threshold_split() -> Column:
    """Return whether an internal node splits on a threshold rather than on categories."""
    return col("split.num_categories") == -1


def split_values() -> Column:
    """Return an internal node's threshold as a one-element array, or its left-branch categories."""
    return col("split.left_categories_or_threshold")


def with_feature_names(nodes_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Add ``feature``, the name of an internal node's split feature, looked up in its model."""
    joined_df = nodes_df.join(models_df.select("model_id", "feature_names"), "model_id")
    feature = get("feature_names", col("split.feature_index"))
    return joined_df.withColumn("feature", feature).drop("feature_names")


def with_layout(nodes_df: DataFrame) -> DataFrame:
    """Add ``is_leaf`` and the columns from ``compute_tree_layout`` to saved nodes."""
    flagged_df = nodes_df.withColumn("is_leaf", is_leaf())
    return scan_numbered_groups(
        flagged_df, TREE_KEYS, "node_no", lambda df: compute_tree_layout(df, TREE_KEYS)
    )


def compute_tree_layout(nodes_df: DataFrame, tree: Sequence[str]) -> DataFrame:
    """Add ``parent_no``, ``side``, ``depth``, ``leaves_before`` and each subtree's ``last_no``.

    Only ``node_no``, ``is_leaf`` and the key columns listed in ``tree`` are read.
    """
    node_no = col("node_no")
    leaf_counts_df = _count_preceding_leaves(nodes_df, tree, "leaves_before")
    left_turns_df = leaf_counts_df.withColumn(
        "left_turns", node_no - 2 * col("leaves_before")
    )
    spine_window = Window.partitionBy(*tree, "left_turns", "spine_no").orderBy(
        "node_no"
    )
    full_spine_window = spine_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    spines_df = _count_preceding_leaves(
        left_turns_df, [*tree, "left_turns"], "spine_no"
    ).withColumns(
        {
            "n_above": row_number().over(spine_window) - 1,
            "parent_no": coalesce(
                lag(node_no).over(spine_window), when(node_no > 0, node_no - 1)
            ),
            "last_no": F.max(node_no).over(full_spine_window),
        }
    )
    depth_delta = when(col("is_leaf"), -col("n_above")).otherwise(1)
    side = (
        when(node_no == 0, "root").when(col("n_above") == 0, "left").otherwise("right")
    )
    return (
        with_preceding(spines_df, tree, ["node_no"], sums={"depth": depth_delta})
        .withColumns({"depth": col("depth").cast("int"), "side": side})
        .drop("left_turns", "spine_no", "n_above")
    )


def _count_preceding_leaves(
    nodes_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    return with_preceding(
        nodes_df, keys, ["node_no"], sums={output_col: col("is_leaf").cast("int")}
    )
