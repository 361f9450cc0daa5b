"""Jobs for category encoding, feature engineering, vectorization and train/test splitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wreckoner.functions.features import feature_array
from wreckoner.functions.splits import assign_split
from wreckoner.functions.text import tokens
from wreckoner.operators import codes, preparation
from wreckoner.operators.learning.comparisons import union_tables
from wreckoner.operators.learning.examples import Examples
from wreckoner.operators.learning.word_vectors import (
    TEXT_COLUMNS,
    TEXTS,
    embed_texts,
    vocabulary,
)
from wreckoner.plans.feature_sets import (
    FEATURE_SETS,
    FEATURES_WITH_STATE,
    STANDARD_FEATURES,
)
from wreckoner.runtime import run_in_parallel
from wreckoner.sources.storage import resolve_output_dir, write_table
from wreckoner.sources.tables import read_table


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup table that encodes daylight, source and state as integers."""
    return codes.rank_categories(
        codes.count_categories(read_table(spark, data_dir, "accidents"))
    )


def prepare_accidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the cleaned table for all models: label, duration, category codes and imputed values.

    Writes ``prepared``.
    """
    features_df = preparation.with_features(read_table(spark, data_dir, "accidents"))
    output_path = resolve_output_dir(spark, "prepare", output_dir)
    return write_table(
        preparation.clean_reports(features_df), f"{output_path}/prepared"
    )


def lost_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports dropped between the raw table and complete feature vectors."""
    features_df = preparation.with_ordered_features(
        read_table(spark, data_dir, "accidents")
    )
    return preparation.count_remaining_by_step(features_df)


def feature_set_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable reports and labels per feature set, since each set drops different rows."""
    features_df = preparation.with_ordered_features(
        read_table(spark, data_dir, "accidents")
    )
    return preparation.compute_feature_set_coverage(features_df, FEATURE_SETS)


def classifier_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and an array of the 25 standard features for each usable report."""
    usable_df = Examples.of(read_table(spark, data_dir, "accidents")).usable(
        STANDARD_FEATURES
    )
    return usable_df.select(
        "id", "label", feature_array(STANDARD_FEATURES).alias("features")
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each usable report to the 75% training or 25% test set that all models use."""
    features_df = preparation.with_ordered_features(
        read_table(spark, data_dir, "accidents")
    )
    return preparation.usable(features_df).select(
        "id", "label", assign_split(col("id")).alias("split")
    )


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize descriptions and weather conditions into arrays of lowercase words."""
    token_cols = [
        tokens(col(text_spec.column)).alias(f"{text_spec.name}_tokens")
        for text_spec in TEXTS
    ]
    return read_table(spark, data_dir, "accidents").select("id", *token_cols)


def prepare_accidents_with_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the cleaned table with low-dimensional description and weather embeddings.

    Writes ``prepared_with_text`` with all features, and returns it without the non-text features.
    """
    examples = Examples.of(read_table(spark, data_dir, "accidents"), *TEXT_COLUMNS)
    output_path = resolve_output_dir(spark, "prepare", output_dir)
    prepared_df = write_table(
        embed_texts(examples.rows), f"{output_path}/prepared_with_text"
    )
    return prepared_df.drop(*FEATURES_WITH_STATE)


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the description and weather vocabularies with each word's count and embedding."""
    reports_df = read_table(spark, data_dir, "accidents")
    vocab_dfs = run_in_parallel(
        spark, lambda text_spec: vocabulary(reports_df, text_spec), TEXTS
    )
    return union_tables(
        vocab_df.filter(col("word") != "").select(lit(column).alias("column_name"), "*")
        for column, vocab_df in zip(TEXT_COLUMNS, vocab_dfs)
    )
