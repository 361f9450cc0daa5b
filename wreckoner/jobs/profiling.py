"""Jobs that profile accident reports before model training."""

from pyspark.sql import DataFrame, SparkSession

from wreckoner.operators import cuts, profiles, sketches
from wreckoner.operators.preparation import usable, with_ordered_features
from wreckoner.plans.feature_sets import CONTINUOUS_FEATURES, ORDERED_FEATURES
from wreckoner.schema import columns_of_type
from wreckoner.sources.tables import read_table


def severity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports by severity to show class imbalance."""
    return profiles.severity_counts(read_table(spark, data_dir, "accidents"))


def extreme_severity_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the rare reports whose severity is neither 2 nor 3."""
    return profiles.extreme_severities(read_table(spark, data_dir, "accidents"))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per source and column to decide what to impute, drop or keep."""
    return profiles.missing_values(read_table(spark, data_dir, "accidents"))


def regional_severity_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each source's share of severity 3 versus severity 2 varies by state."""
    return profiles.regional_bias(read_table(spark, data_dir, "accidents"))


def severity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count severities per half-degree grid cell to show how well location predicts severity."""
    return profiles.map_cells(read_table(spark, data_dir, "accidents"))


def duration_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duration, distance and their share of default values by source and severity."""
    return profiles.durations_and_distances(read_table(spark, data_dir, "accidents"))


def severity_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize severity by road flag, weather condition and daylight."""
    return profiles.conditions(read_table(spark, data_dir, "accidents"))


def best_split_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ordered feature's best split threshold for severity by exhaustive search."""
    usable_df = usable(with_ordered_features(read_table(spark, data_dir, "accidents")))
    return cuts.find_best_thresholds(usable_df, ORDERED_FEATURES)


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the boundaries of 32 equal-frequency bins for each continuous feature."""
    usable_df = usable(with_ordered_features(read_table(spark, data_dir, "accidents")))
    return sketches.compute_feature_bins(usable_df, CONTINUOUS_FEATURES)


def approx_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each string column's cardinality to distinguish categorical data from free text."""
    reports_df = read_table(spark, data_dir, "accidents")
    return sketches.estimate_distinct_counts(reports_df, columns_of_type("string"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent description words per severity to check for label leakage."""
    return sketches.find_frequent_words(read_table(spark, data_dir, "accidents"))
