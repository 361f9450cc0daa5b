"""Summary tables for saved trees: nodes, leaves, shape and feature importances."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    get,
    posexplode,
    size,
    sort_array,
    try_divide,
    when,
)

from wreckoner.functions import scores
from wreckoner.operators.running import scan_numbered_groups, with_preceding
from wreckoner.operators.trees.layout import (
    TREE_KEYS,
    is_leaf,
    is_threshold_split,
    split_values,
    with_layout,
)

_NODE_POSITION_COLUMNS = (*TREE_KEYS, "node_no", "left_child")


def build_edges(named_nodes_df: DataFrame) -> DataFrame:
    """Add each node's tree position, and its split as ``op`` with a threshold or categories."""
    is_continuous = ~col("is_leaf") & is_threshold_split()
    is_categorical = ~col("is_leaf") & ~is_threshold_split()
    return with_layout(named_nodes_df).withColumns(
        {
            "op": when(is_continuous, "<=").when(is_categorical, "in"),
            "threshold": when(is_continuous, get(split_values(), 0)),
            "left_categories": when(
                is_categorical, sort_array(split_values().cast("array<int>"))
            ),
        }
    )


def leaves(nodes_df: DataFrame) -> DataFrame:
    """Return every leaf, numbered left to right, with its training row count per label."""
    node_no = col("node_no")
    n_rows = col("raw_count")
    assign_leaf_numbers = partial(
        with_preceding,
        keys=TREE_KEYS,
        order=["node_no"],
        sums={"leaf_no": is_leaf().cast("int")},
        totals={"root_count": when(node_no == 0, n_rows)},
    )
    leaves_and_roots_df = nodes_df.filter(is_leaf() | (node_no == 0))
    numbered_df = scan_numbered_groups(
        leaves_and_roots_df, TREE_KEYS, "node_no", assign_leaf_numbers
    )
    return numbered_df.filter(is_leaf()).select(
        *TREE_KEYS,
        col("leaf_no").cast("int"),
        "node_no",
        col("prediction").cast("int"),
        col("impurity_stats").cast("array<bigint>").alias("label_counts"),
        (array_max("impurity_stats") / n_rows).alias("purity"),
        (n_rows / col("root_count")).alias("share_of_tree"),
    )


def shapes(nodes_df: DataFrame) -> DataFrame:
    """Return the size, depth and breadth of every tree."""
    feature = when(~col("is_leaf"), col("feature_index"))
    levels_df = (
        with_layout(nodes_df.select(*_NODE_POSITION_COLUMNS, "split.feature_index"))
        .groupBy(*TREE_KEYS, "depth")
        .agg(
            count("*").alias("n_nodes"),
            count_if("is_leaf").alias("n_leaves"),
            collect_set(feature).alias("features"),
        )
    )
    return levels_df.groupBy(*TREE_KEYS).agg(
        F.sum("n_nodes").cast("int").alias("n_nodes"),
        F.sum("n_leaves").cast("int").alias("n_leaves"),
        F.max("depth").alias("max_depth"),
        expr("shiftleft(1L, max(depth))").alias("max_breadth"),
        F.max("n_nodes").cast("int").alias("widest_level"),
        size(array_distinct(flatten(collect_list("features")))).alias(
            "n_features_used"
        ),
    )


def compute_depth_curves(nodes_df: DataFrame) -> DataFrame:
    """Compute training metrics for every tree, pruned to each depth up to its full depth."""
    levels_df = (
        with_layout(
            nodes_df.select(*_NODE_POSITION_COLUMNS, "prediction", "impurity_stats")
        )
        .select("*", posexplode("impurity_stats").alias("label", "n"))
        .groupBy(*TREE_KEYS, "depth", "is_leaf", "label", "prediction")
        .agg(F.sum("n").alias("n"), count_if(col("label") == 0).alias("n_nodes"))
        .withColumn("tree_depth", F.max("depth").over(Window.partitionBy(*TREE_KEYS)))
    )
    # Pruning at a node's depth makes it a leaf; an original leaf also counts at all greater depths.
    cut_depths = expr("sequence(depth, if(is_leaf, tree_depth, depth))")
    return (
        levels_df.withColumn("cut_depth", explode(cut_depths))
        .groupBy(*TREE_KEYS, "cut_depth")
        .agg(
            F.sum("n_nodes").cast("int").alias("n_leaves"),
            scores.confusion("n").alias("matrix"),
        )
        .withColumns(
            {"accuracy": scores.accuracy("matrix"), "f1": scores.weighted_f1("matrix")}
        )
        .drop("matrix")
    )


def compute_feature_importances(nodes_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Compute each feature's impurity gain, normalized per tree and averaged per model."""
    tree_gain = F.sum("gain").over(Window.partitionBy(*TREE_KEYS))
    weights_df = (
        nodes_df.filter(~is_leaf())
        .groupBy(*TREE_KEYS, col("split.feature_index").alias("feature_index"))
        .agg(count("*").alias("n_splits"), expr("sum(gain * raw_count)").alias("gain"))
        .repartition("model_id")
        .withColumn("weight", when(tree_gain > 0, col("gain") / tree_gain))
        .groupBy("model_id", "feature_index")
        .agg(F.sum("n_splits").alias("n_splits"), F.sum("weight").alias("weight"))
    )
    # Weights sum to 1 per tree, so a model's total is its number of trees with positive gain.
    n_trees = F.round(F.sum("weight").over(Window.partitionBy("model_id")))
    importances_df = weights_df.withColumn("importance", try_divide("weight", n_trees))
    return (
        models_df.select(
            "model_id", posexplode("feature_names").alias("feature_index", "feature")
        )
        .join(importances_df, ["model_id", "feature_index"], "left")
        .select("model_id", "feature", "n_splits", "importance")
        .fillna(0, ["n_splits", "importance"])
    )
