"""Save and load boosted models in shared storage for scoring in later sessions.

A model directory contains two Parquet tables: ``trees``, a single row with the feature names, bins
and all trees, and ``codes``, the category encodings used during training.
"""

import uuid
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import when

from wreckoner.functions.features import is_complete
from wreckoner.functions.scores import index_of_max
from wreckoner.operators.codes import (
    CategoryEncoder,
    build_category_encoder,
    rank_categories,
)
from wreckoner.operators.learning.boosted_model import Bins, BoostedModel, Tree
from wreckoner.operators.learning.boosting import FittedBoosters
from wreckoner.operators.preparation import with_features
from wreckoner.plans.grids import Hyperparameters
from wreckoner.runtime import PickledBroadcast
from wreckoner.sources.storage import exists, ensure_dir, write_table
from wreckoner.sources.tables import create_small_dataframe

_MODEL_SCHEMA = """
    save_id string, feature_names array<string>, cuts array<array<double>>, unordered array<int>,
    max_depth int, learning_rate double,
    trees array<struct<feature array<int>, right_bins binary, steps array<array<float>>>>
"""


@dataclass(frozen=True)
class SavedBooster:
    """A loaded model with its hyperparameters and category encoder."""

    boosters: FittedBoosters
    settings: Hyperparameters
    codes: CategoryEncoder

    def score(self, reports: DataFrame) -> DataFrame:
        """Add feature columns, ``probability`` and ``prediction`` to raw reports.

        ``probability`` and ``prediction`` are null if a feature is missing or a category is unseen.
        """
        probabilities = self.boosters.probability(self.settings)
        return (
            with_features(reports, self.codes)
            .withColumn(
                "probability", when(is_complete(self.boosters.features), probabilities)
            )
            .withColumn("prediction", index_of_max("probability"))
        )


def save_booster(
    boosters: FittedBoosters,
    params: Hyperparameters,
    category_counts: DataFrame,
    path: str,
) -> None:
    """Save the model for ``params`` and its category encodings, overwriting any existing model."""
    spark = category_counts.sparkSession
    model = boosters.model(params)
    save_id = uuid.uuid4().hex
    bin_edges = [edges.astype(float).tolist() for edges in model.bins.cuts]
    trees = [
        (t.feature.tolist(), t.right_bins.tobytes(), t.steps.tolist())
        for t in model.finished
    ]
    feature_metadata = (list(boosters.features), bin_edges, list(model.bins.unordered))
    row = (save_id, *feature_metadata, model.max_depth, model.learning_rate, trees)
    write_table(rank_categories(category_counts), f"{path}/codes")
    ensure_dir(spark, _save_marker_path(path, save_id))
    write_table(create_small_dataframe(spark, [row], _MODEL_SCHEMA), f"{path}/trees")


def load_booster(spark: SparkSession, path: str) -> SavedBooster:
    """Load a saved model.

    Raises ``ValueError`` if ``trees`` and ``codes`` come from different saves, for example after a
    failed write.
    """
    model_row = spark.read.parquet(f"{path}/trees").first()
    if not exists(spark, _save_marker_path(path, model_row.save_id)):
        raise ValueError(f"the model in {path} was not saved completely")
    bins = Bins(list(map(np.array, model_row.cuts)), model_row.unordered)
    trees = [
        _deserialize_tree(tree_row, model_row.max_depth, bins)
        for tree_row in model_row.trees
    ]
    model_params = (model_row.max_depth, model_row.learning_rate)
    return SavedBooster(
        FittedBoosters(
            model_row.feature_names,
            [model_params],
            PickledBroadcast(spark, [BoostedModel(bins, *model_params, trees)]),
        ),
        {
            "max_depth": model_params[0],
            "boosting_rounds": len(trees),
            "learning_rate": model_params[1],
        },
        build_category_encoder(spark.read.parquet(f"{path}/codes").drop("code")),
    )


def _save_marker_path(path: str, save_id: str) -> str:
    return f"{path}/codes/_save-{save_id}"


def _deserialize_tree(tree_row: Row, depth: int, bins: Bins) -> Tree:
    tree = Tree(depth, bins)
    tree.height, tree.steps = depth, np.array(tree_row.steps, dtype=np.float32)
    tree.feature[:] = tree_row.feature
    tree.right_bins.flat = np.frombuffer(tree_row.right_bins, np.uint8)
    return tree
