"""Streaming jobs that process all available input and return the cumulative result.

Rerun a job with the same ``output_dir`` to process only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from wreckoner.operators.trees.catalog import get_latest_model
from wreckoner.sources.storage import resolve_output_dir
from wreckoner.sources.tables import read_table, stream_table
from wreckoner.streaming import histogram, loading, messages, monitoring


def stream_ingest_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV exports incrementally, with running line counts per file."""
    lines = stream_table(spark, data_dir, "accident_csv")
    return loading.load_lines(
        lines, _get_stream_dir(spark, output_dir, "csv_load")
    ).catch_up()


def stream_prepare_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build feature vectors for incoming reports, using the category encodings from training."""
    return messages.vectorize(
        stream_table(spark, data_dir, "accident_feed"),
        read_table(spark, data_dir, "accidents"),
        _get_stream_dir(spark, output_dir, "feed_features"),
    ).catch_up()


def stream_score_accidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the severity of incoming reports with the latest tree for the standard features."""
    return messages.score(
        stream_table(spark, data_dir, "accident_feed"),
        read_table(spark, data_dir, "accidents"),
        get_latest_model(read_table(spark, data_dir, "saved_models"), "tree", "all"),
        read_table(spark, data_dir, "tree_nodes"),
        _get_stream_dir(spark, output_dir, "feed_predictions"),
    ).catch_up()


def stream_severity_histogram(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the severity counts per state as new reports and corrections arrive."""
    return histogram.stream_severity_counts(
        stream_table(spark, data_dir, "accident_feed"),
        read_table(spark, data_dir, "accidents"),
        _get_stream_dir(spark, output_dir, "severities_by_state"),
    ).catch_up()


def stream_daily_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each trial's daily test accuracy and F1 as its predictions arrive."""
    predictions = stream_table(spark, data_dir, "trial_predictions")
    stream_dir = _get_stream_dir(spark, output_dir, "daily_scores")
    return monitoring.daily_scores(predictions, stream_dir).catch_up()


def stream_grid_leaders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor each tuning run's trial count, failure count and current best model."""
    trials = stream_table(spark, data_dir, "grid_trials")
    return monitoring.run_leaders(
        trials, _get_stream_dir(spark, output_dir, "run_leaders")
    ).catch_up()


def _get_stream_dir(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return a per-stream subdirectory, so that multiple streams can share one ``output_dir``."""
    return f"{resolve_output_dir(spark, 'stream', output_dir)}/{name}"
