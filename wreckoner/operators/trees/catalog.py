"""The register of saved models: their real settings, and which of them are the newest."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc

from wreckoner.functions.json_values import json_object_or_null, members, strict_cast
from wreckoner.operators.keyed import first_per_key
from wreckoner.plans.feature_sets import Features

# Column, then key and type in MLlib's model metadata.
_PROPERTIES = {
    "uid": ("uid", "string"),
    "num_features": ("numFeatures", "int"),
    "num_classes": ("numClasses", "int"),
}
_SETTINGS = {
    "max_depth": ("maxDepth", "int"),
    "min_instances": ("minInstancesPerNode", "int"),
    "max_bins": ("maxBins", "int"),
    "impurity": ("impurity", "string"),
    "seed": ("seed", "bigint"),
    "num_trees": ("numTrees", "int"),
}


@dataclass(frozen=True)
class SavedModel:
    """One entry of the register."""

    model_id: int
    feature_set: str
    feature_names: Features


def get_model_params(models: DataFrame) -> DataFrame:
    """The settings that each model was trained with: those the user set, else the defaults."""
    document = col("document")
    setting_keys = [key for key, _ in _SETTINGS.values()]
    parsed = models.withColumn(
        "document", json_object_or_null(col("metadata"))
    ).withColumns(
        {
            "top": members(document, [key for key, _ in _PROPERTIES.values()]),
            "chosen": members(document, setting_keys, within="paramMap"),
            "defaults": members(document, setting_keys, within="defaultParamMap"),
        }
    )
    properties = [
        strict_cast(col(f"top.{key}"), kind).alias(name)
        for name, (key, kind) in _PROPERTIES.items()
    ]
    settings = [
        strict_cast(coalesce(f"chosen.{key}", f"defaults.{key}"), kind).alias(name)
        for name, (key, kind) in _SETTINGS.items()
    ]
    return parsed.select(
        "model_id", document.isNotNull().alias("readable"), *properties, *settings
    )


def get_latest_model(
    models: DataFrame, classifier: str, feature_set: str | None = None
) -> DataFrame:
    """The latest model of one kind, if there is any; of any feature set unless one is named."""
    candidates = models.filter(col("classifier") == classifier)
    if feature_set is not None:
        candidates = candidates.filter(col("feature_set") == feature_set)
    return candidates.orderBy(desc("saved_at"), desc("model_id")).limit(1)


def get_latest_model_per_feature_set(models: DataFrame, classifier: str) -> DataFrame:
    """The latest model of one kind for each feature set."""
    candidates = models.filter(col("classifier") == classifier)
    return first_per_key(
        candidates, ["feature_set"], desc("saved_at"), desc("model_id")
    )


def collect_saved_models(chosen: DataFrame) -> list[SavedModel]:
    """The few models picked by ``newest`` or ``newest_per_feature_set``."""
    rows = chosen.select("model_id", "feature_set", "feature_names").collect()
    return [SavedModel(*row) for row in rows]
