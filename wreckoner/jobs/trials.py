"""Jobs that report on past tuning runs using the trial log and saved predictions."""

from pyspark.sql import DataFrame, SparkSession

from wreckoner.operators import evaluation, trial_log
from wreckoner.sources.result_files import write_result_files
from wreckoner.sources.storage import resolve_output_dir
from wreckoner.sources.tables import read_table


def best_of_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best hyperparameters of each logged grid search by test F1."""
    return trial_log.winners_with_ties(read_table(spark, data_dir, "grid_trials"))


def export_grid_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the scored trials as pipe-delimited files, flagging the best trial of each search.

    Writes ``grid_results`` and returns the exported rows.
    """
    flagged = trial_log.flag_winners(read_table(spark, data_dir, "grid_trials"))
    return write_result_files(
        flagged, f"{resolve_output_dir(spark, 'export', output_dir)}/grid_results"
    )


def experiment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's classifiers and ablations, with the F1 drop from the full feature set."""
    return trial_log.compare_experiments(read_table(spark, data_dir, "grid_trials"))


def hyperparameter_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how stable the best hyperparameters are across runs and feature sets."""
    return trial_log.winning_settings(read_table(spark, data_dir, "grid_trials"))


def unfinished_grid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the grid points left to train in interrupted or failed searches."""
    return trial_log.unfinished_points(read_table(spark, data_dir, "grid_trials"))


def prediction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each trial's training and test predictions against a majority-class baseline."""
    return evaluation.compute_metrics_with_baselines(
        read_table(spark, data_dir, "trial_predictions")
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial's confusion matrix of actual versus predicted severity."""
    return evaluation.compute_confusion_cells(
        read_table(spark, data_dir, "trial_predictions")
    )


def class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial's precision, recall and F1 per severity, which aggregate metrics hide."""
    return evaluation.compute_label_metrics(
        read_table(spark, data_dir, "trial_predictions")
    )


def scores_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each classifier type's errors and metrics by state and provider."""
    return evaluation.compute_regional_metrics(
        read_table(spark, data_dir, "trial_predictions"),
        read_table(spark, data_dir, "grid_trials"),
        read_table(spark, data_dir, "accidents"),
    )


def classifier_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise agreement between a run's trials on the accidents both have scored."""
    return evaluation.compute_pairwise_agreement(
        read_table(spark, data_dir, "trial_predictions"),
        read_table(spark, data_dir, "grid_trials"),
    )
