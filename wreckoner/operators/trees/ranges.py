"""Summarize each leaf's decision path as one range or category list per feature."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    least,
    lit,
    sequence,
    sort_array,
    when,
)

from wreckoner.operators.running import is_segmented
from wreckoner.operators.trees.layout import (
    TREE_KEYS,
    is_threshold_split,
    split_values,
    with_layout,
)

LEAVES_PER_TASK = 100_000


def compute_leaf_ranges(named_nodes_df: DataFrame) -> DataFrame:
    """Return one row per leaf and split feature on its decision path.

    The leaves under a node are numbered consecutively, so each split is exploded over a range of
    leaf numbers without traversing the tree.
    """
    nodes_df = with_layout(named_nodes_df)
    goes_left = col("goes_left")
    threshold = get(split_values(), 0)
    all_categories = sequence(lit(0), col("split.num_categories") - 1)
    left_categories = split_values().cast("array<int>")
    branch_categories = when(
        goes_left, array_intersect(all_categories, left_categories)
    ).otherwise(array_except(all_categories, left_categories))
    ranges_df = (
        _explode_splits_per_leaf(nodes_df.filter(~col("is_leaf")))
        .groupBy(*TREE_KEYS, "leaf_no", "feature")
        .agg(
            count("*").cast("int").alias("n_tests"),
            F.max(when(is_threshold_split() & ~goes_left, threshold)).alias("above"),
            F.min(when(is_threshold_split() & goes_left, threshold)).alias("up_to"),
            collect_list(when(~is_threshold_split(), branch_categories)).alias(
                "passing"
            ),
        )
    )
    leaves_df = nodes_df.filter("is_leaf").select(
        *TREE_KEYS, col("leaves_before").alias("leaf_no"), "node_no", "prediction"
    )
    leaf_categories = aggregate("passing", get("passing", 0), array_intersect)
    return ranges_df.join(leaves_df, [*TREE_KEYS, "leaf_no"]).select(
        *TREE_KEYS,
        "node_no",
        "feature",
        "n_tests",
        "above",
        "up_to",
        sort_array(leaf_categories).alias("categories"),
        col("prediction").cast("int"),
    )


def _explode_splits_per_leaf(splits_df: DataFrame) -> DataFrame:
    """Return one row per internal node and descendant ``leaf_no``, with a ``goes_left`` flag."""
    last_leaf = expr("leaves_before + (last_no - node_no) div 2")
    first_right_leaf = expr("leaves_before + (right_child - node_no) div 2")
    chunk_starts = sequence("leaves_before", last_leaf, lit(LEAVES_PER_TASK))
    chunks_df = splits_df.withColumn("start", explode(chunk_starts))
    if is_segmented(splits_df):
        chunks_df = chunks_df.repartition(*TREE_KEYS, "node_no", "start")
    leaf_numbers = sequence(
        "start", least(col("start") + LEAVES_PER_TASK - 1, last_leaf)
    )
    return chunks_df.withColumn("leaf_no", explode(leaf_numbers)).withColumn(
        "goes_left", col("leaf_no") < first_right_leaf
    )
