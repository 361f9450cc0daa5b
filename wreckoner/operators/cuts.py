"""Exhaustive search for the split threshold of each feature that best separates the labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from wreckoner.functions.features import feature_array
from wreckoner.operators.running import SEGMENT, segment_by_range, with_preceding
from wreckoner.plans.feature_sets import Features
from wreckoner.schema import LABELS
from wreckoner.sources.tables import create_small_dataframe

GAIN_TOLERANCE = 1e-13


def find_best_thresholds(df: DataFrame, features: Features) -> DataFrame:
    """Return each feature's split with the highest Gini gain, breaking ties by lowest threshold.

    Labels are counted per distinct value. Cumulative counts over range partitions then give the
    left and right counts of every split, so no single task holds all values of a feature.
    """
    counts = (
        df.select("label", posexplode(feature_array(features)).alias("index", "value"))
        .groupBy("index", "value")
        .agg(*(count_if(col("label") == label).alias(f"n_{label}") for label in LABELS))
    )
    cumulative_counts = with_preceding(
        segment_by_range(counts, "index", "value"),
        ["index"],
        ["value"],
        sums={f"left_{label}": col(f"n_{label}") for label in LABELS},
        maxima={"value_below": col("value")},
        totals={
            "n_values": lit(1),
            **{f"all_{label}": col(f"n_{label}") for label in LABELS},
        },
    )
    totals = [col(f"all_{label}") for label in LABELS]
    left = [col(f"left_{label}") for label in LABELS]
    right = [total - left_count for total, left_count in zip(totals, left)]
    gain = (
        _weighted_purity(left) + _weighted_purity(right) - _weighted_purity(totals)
    ) / sum(totals)
    splits = cumulative_counts.select(
        "index",
        SEGMENT,
        "n_values",
        ((col("value_below") + col("value")) / 2).alias("threshold"),
        gain.alias("gain"),
        sum(left).alias("n_left"),
        sum(right).alias("n_right"),
    )
    candidates = _filter_near_best(_filter_near_best(splits, "index", SEGMENT), "index")
    split = when(
        col("gain").isNotNull(), struct("threshold", "gain", "n_left", "n_right")
    )
    best_splits = candidates.groupBy("index", "n_values").agg(F.min(split).alias("cut"))
    feature_names = create_small_dataframe(
        df.sparkSession, enumerate(features), "index int, feature string"
    )
    feature_splits = feature_names.join(best_splits, "index", "left").fillna(
        0, "n_values"
    )
    return feature_splits.select("feature", "n_values", "cut.*")


def _weighted_purity(counts: list[Column]) -> Column:
    """Return the row count times (1 - Gini impurity), or null if there are no rows."""
    return try_divide(sum(F.pow(count, 2) for count in counts), sum(counts))


def _filter_near_best(splits: DataFrame, *keys: str) -> DataFrame:
    """Keep splits whose gain is within ``GAIN_TOLERANCE`` of their group's maximum.

    A feature's minimum value has no split below it, so its gain is null. That row is also kept so
    that constant features are not dropped.
    """
    gain_diff = F.max("gain").over(Window.partitionBy(*keys)) - col("gain")
    is_near_best = coalesce(gain_diff <= GAIN_TOLERANCE, lit(True))
    return splits.withColumn("is_near", is_near_best).filter("is_near").drop("is_near")
