"""Jobs that inspect saved decision trees and random forests and run batch inference."""

from pyspark.sql import DataFrame, SparkSession

from wreckoner.operators.preparation import with_features
from wreckoner.operators.trees import (
    catalog,
    explaining,
    listings,
    ranges,
    rendering,
    scoring,
    structure,
)
from wreckoner.operators.trees.layout import TREE_KEYS, with_feature_names
from wreckoner.sources.model_files import export_trees_as_json
from wreckoner.sources.storage import resolve_output_dir, write_table
from wreckoner.sources.tables import read_table


def saved_model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the metadata of all saved models into a table of training parameters."""
    return catalog.get_model_params(_read_models(spark, data_dir))


def leaf_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each tree's leaves from left to right, with training row counts per severity."""
    return structure.leaves(_read_nodes(spark, data_dir))


def tree_node_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten saved trees into a node table with parent, side, depth and split condition."""
    position_cols = ["node_no", "parent_no", "side", "depth", "is_leaf"]
    split_cols = ["feature", "op", "threshold", "left_categories"]
    return structure.build_edges(
        _read_nodes_with_feature_names(spark, data_dir)
    ).select(*TREE_KEYS, *position_cols, *split_cols)


def tree_shape_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, depth and breadth of each tree, including trees in forests."""
    return structure.shapes(_read_nodes(spark, data_dir))


def tree_depth_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training metrics for every tree pruned to each depth, without retraining."""
    return structure.compute_depth_curves(_read_nodes(spark, data_dir))


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importances for each saved tree or forest."""
    return structure.compute_feature_importances(
        _read_nodes(spark, data_dir), _read_models(spark, data_dir)
    )


def leaf_feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each leaf's decision path to one range or category list per feature."""
    return ranges.compute_leaf_ranges(_read_nodes_with_feature_names(spark, data_dir))


def tree_rule_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each tree as indented if-else rules, with feature names and leaf class counts."""
    return rendering.rule_lines(_read_nodes_with_feature_names(spark, data_dir))


def tree_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each tree as a nested JSON document for a tree viewer.

    Writes ``tree_documents``, one line of JSON per tree.
    """
    documents_df = rendering.documents(_read_nodes_with_feature_names(spark, data_dir))
    return export_trees_as_json(
        documents_df, f"{resolve_output_dir(spark, 'trees', output_dir)}/tree_documents"
    )


def parse_tree_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse text dumps of trees and forests into a node table."""
    return listings.parse_listing_nodes(read_table(spark, data_dir, "tree_listings"))


def score_with_saved_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each report's severity with the latest tree trained on the standard features.

    Writes ``tree_predictions``.
    """
    latest_model = catalog.get_latest_model(
        _read_models(spark, data_dir), "tree", "all"
    )
    scorer = scoring.load_scorer(latest_model, _read_nodes(spark, data_dir))
    predictions_df = scoring.tree_predictions(
        _read_accidents_with_features(spark, data_dir), scorer
    )
    output_df = predictions_df.select(
        "id", "model_id", "node_no", "predicted_severity", "probability"
    )
    return write_table(
        output_df, f"{resolve_output_dir(spark, 'score', output_dir)}/tree_predictions"
    )


def score_with_saved_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict severity for reports with complete features using all trees in the latest forest.

    Writes ``forest_predictions``.
    """
    latest_model = catalog.get_latest_model(_read_models(spark, data_dir), "forest")
    scorer = scoring.load_scorer(latest_model, _read_nodes(spark, data_dir))
    predictions_df = scoring.forest_predictions(
        _read_accidents_with_features(spark, data_dir), scorer
    )
    return write_table(
        predictions_df,
        f"{resolve_output_dir(spark, 'score', output_dir)}/forest_predictions",
    )


def explain_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions to the latest forest's prediction for each report."""
    latest_model = catalog.get_latest_model(_read_models(spark, data_dir), "forest")
    scorer = scoring.load_scorer(latest_model, _read_nodes(spark, data_dir))
    return explaining.explain(_read_accidents_with_features(spark, data_dir), scorer)


def backtest_saved_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest tree per feature set on current reports to detect model drift."""
    latest_models = catalog.get_latest_model_per_feature_set(
        _read_models(spark, data_dir), "tree"
    )
    return scoring.backtest(
        _read_accidents_with_features(spark, data_dir),
        latest_models,
        _read_nodes(spark, data_dir),
    )


def _read_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_models")


def _read_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tree_nodes")


def _read_nodes_with_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_feature_names(
        _read_nodes(spark, data_dir), _read_models(spark, data_dir)
    )


def _read_accidents_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_features(read_table(spark, data_dir, "accidents"))
