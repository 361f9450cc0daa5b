"""Parse text dumps of trees and forests into node tables.

Dumps lose their indentation, so the structure is inferred from the ``If`` and ``Predict`` lines,
which list the nodes in pre-order. Each line is parsed independently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    get,
    lit,
    regexp_extract_all,
    split,
    struct,
    when,
)

from wreckoner.operators.running import scan_numbered_groups, with_preceding
from wreckoner.operators.trees.layout import compute_tree_layout

_LISTING_TREE_KEYS = ["listing_id", "tree_no"]


def parse_listing_nodes(lines: DataFrame) -> DataFrame:
    """Return one row per ``If`` or ``Predict`` line, with its tree position and parsed fields."""
    text = col("text")
    tree_lines_df = (
        lines.withColumn("text", btrim("raw_line", lit(" \t\r")))
        .drop("raw_line")
        .withColumns(
            {"is_title": text.contains("Tree"), "is_leaf": text.startswith("Predict")}
        )
        .filter(col("is_title") | col("is_leaf") | text.startswith("If"))
    )
    return scan_numbered_groups(
        tree_lines_df, ["listing_id"], "line_no", _assign_node_positions
    ).select(
        *_LISTING_TREE_KEYS,
        "node_no",
        "parent_no",
        "side",
        "depth",
        _extract_first_match(r"^If \(feature (\d+) ")
        .cast("int")
        .alias("feature_index"),
        _extract_first_match(r"^If \(feature \d+ <= (.+)\)")
        .cast("double")
        .alias("threshold"),
        _extract_numbers(r"^If \(feature \d+ in \{(.+)\}")
        .cast("array<int>")
        .alias("left_categories"),
        _extract_first_match(r"^Predict: ([^:]+)")
        .cast("double")
        .cast("int")
        .alias("prediction"),
        _extract_numbers(r"^Predict: .+: \(\[(.+)\]\)")
        .cast("array<bigint>")
        .alias("label_counts"),
    )


def _assign_node_positions(lines: DataFrame) -> DataFrame:
    """Drop titles, number the trees and nodes, and compute the layout. A title starts a tree."""
    partition_cols = ["listing_id"]
    order_cols = ["line_no"]
    line = struct("line_no", "is_title")
    nodes_df = with_preceding(
        lines,
        partition_cols,
        order_cols,
        sums={"nodes_before": (~col("is_title")).cast("int")},
        maxima={"line_before": line},
    ).filter(~col("is_title"))
    is_root = coalesce("line_before.is_title", lit(True))
    root_counts_df = with_preceding(
        nodes_df,
        partition_cols,
        order_cols,
        sums={"roots_before": is_root.cast("int")},
        maxima={"last_root": when(is_root, col("nodes_before"))},
    )
    tree_no = col("roots_before") - when(is_root, 0).otherwise(1)
    node_no = when(is_root, 0).otherwise(col("nodes_before") - col("last_root"))
    index_cols = {"tree_no": tree_no.cast("int"), "node_no": node_no.cast("int")}
    temp_cols = ("nodes_before", "line_before", "roots_before", "last_root")
    return compute_tree_layout(
        root_counts_df.withColumns(index_cols).drop(*temp_cols), _LISTING_TREE_KEYS
    )


def _extract_first_match(pattern: str) -> Column:
    return get(regexp_extract_all("text", lit(pattern), 1), 0)


def _extract_numbers(pattern: str) -> Column:
    return split(_extract_first_match(pattern), ",").cast("array<double>")
