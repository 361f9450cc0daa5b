"""Save MLlib trees and forests, and read them back as the node table used by the tree operators."""

from collections.abc import Sequence

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    get_json_object,
    lit,
    timestamp_add,
    when,
)

from wreckoner.sources.storage import scratch_folder
from wreckoner.sources.tables import create_small_dataframe

TreeModel = DecisionTreeClassificationModel | RandomForestClassificationModel

# MLlib's on-disk schema for a tree node.
_SAVED_NODE_SCHEMA = """
    id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint,
    gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>
"""
_SAVED_FOREST_NODE_SCHEMA = f"treeID int, nodeData struct<{_SAVED_NODE_SCHEMA}>"
_SPLIT_SCHEMA = "struct<feature_index int, left_categories_or_threshold array<double>, num_categories int>"


def save_model(
    spark: SparkSession, model: TreeModel, path: str, model_id: int = 0
) -> DataFrame:
    """Save ``model``, overwriting any existing model at ``path``, and return its node table."""
    model.write().overwrite().save(path)
    if isinstance(model, RandomForestClassificationModel):
        schema = _SAVED_FOREST_NODE_SCHEMA
        columns = ("treeID", "nodeData.*")
    else:
        schema = _SAVED_NODE_SCHEMA
        columns = ("0 AS treeID", "*")
    nodes_df = spark.read.schema(schema).parquet(f"{path}/data").selectExpr(*columns)
    return nodes_df.selectExpr(
        f"{model_id:d}L AS model_id",
        "treeID AS tree_no",
        "id AS node_no",
        "prediction",
        "impurity",
        "impurityStats AS impurity_stats",
        "rawCount AS raw_count",
        "gain",
        "leftChild AS left_child",
        "rightChild AS right_child",
        f"CAST(split AS {_SPLIT_SCHEMA}) AS split",
    )


def copy_model_with_trees(
    spark: SparkSession, model: TreeModel, trees: Sequence[Sequence[dict]]
) -> TreeModel:
    """Copy ``model``, replacing its trees with ``trees`` (nodes in MLlib's on-disk format)."""
    node_rows = (
        (tree_no, node) for tree_no, nodes in enumerate(trees) for node in nodes
    )
    nodes_df = create_small_dataframe(
        spark, node_rows, _SAVED_FOREST_NODE_SCHEMA
    ).coalesce(1)
    if not isinstance(model, RandomForestClassificationModel):
        nodes_df = nodes_df.select("nodeData.*")
    with scratch_folder(spark, "model") as temp_dir:
        model.save(f"{temp_dir}/model")
        nodes_df.write.parquet(f"{temp_dir}/model/data", "overwrite")
        return model.load(f"{temp_dir}/model")


def build_registry_entry(
    spark: SparkSession,
    path: str,
    model_id: int,
    feature_set: str,
    features: Sequence[str],
) -> DataFrame:
    """Build the ``saved_models`` row for the tree or forest saved at ``path``."""
    is_forest = get_json_object("value", "$.class").contains("RandomForest")
    saved_at = timestamp_add(
        "millisecond",
        get_json_object("value", "$.timestamp").cast("bigint"),
        lit("1970-01-01").cast("timestamp_ntz"),
    )
    return spark.read.text(f"{path}/metadata").select(
        lit(model_id).cast("bigint").alias("model_id"),
        when(is_forest, "forest").otherwise("tree").alias("classifier"),
        lit(feature_set).alias("feature_set"),
        saved_at.alias("saved_at"),
        lit(list(features)).alias("feature_names"),
        col("value").alias("metadata"),
    )


def export_trees_as_json(documents: DataFrame, path: str) -> DataFrame:
    """Write one JSON line per tree, overwriting any existing export, and read the result back.

    Each line is an object with ``model_id``, ``tree_no`` and the nested tree under ``document``.
    """
    template = '{"model_id":%s,"tree_no":%s,"document":%s}'
    lines = documents.select(format_string(template, "model_id", "tree_no", "document"))
    lines.write.mode("overwrite").text(path)
    return documents.sparkSession.read.schema(documents.schema).json(path)
