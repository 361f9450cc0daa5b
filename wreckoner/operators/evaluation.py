"""Evaluation metrics for predictions logged by tuning trials.

The log contains duplicates and missing values. After deduplication, rows are pre-aggregated into
confusion counts before grouping by trial, so a trial with most of the rows does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from wreckoner.functions import scores
from wreckoner.operators.skew import skew_aware_join
from wreckoner.schema import N_LABELS
from wreckoner.sources.storage import checkpointed

TRIALS_PER_BLOCK = 64


def judged(predictions: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Return distinct rows with a non-null label and prediction, including ``extra_cols``."""
    valid_df = predictions.dropna(subset=["label", "prediction"])
    return valid_df.select(
        "trial_id", "accident_id", "label", "prediction", *extra_cols
    ).distinct()


def held_out(predictions: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Apply ``judged`` to the test split only."""
    return judged(predictions.filter(col("split") == "test"), *extra_cols)


def compute_confusion_matrices(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute a ``confusion`` matrix for each group defined by ``keys``."""
    return rows.groupBy(*keys).agg(scores.confusion().alias("confusion"))


def compute_metrics_with_baselines(predictions: DataFrame) -> DataFrame:
    """Compute accuracy and F1 per trial and split, along with majority-class baselines."""
    keys = ["trial_id", "split"]
    return compute_confusion_matrices(judged(predictions, "split"), keys).select(
        *keys,
        *scores.summary_metrics("confusion"),
        scores.baseline_accuracy("confusion").alias("baseline_accuracy"),
        scores.baseline_f1("confusion").alias("baseline_f1"),
    )


def compute_confusion_cells(predictions: DataFrame) -> DataFrame:
    """Return one row for each of the 16 confusion matrix cells per trial and split."""
    keys = ["trial_id", "split"]
    cells = compute_confusion_matrices(judged(predictions, "split"), keys).select(
        *keys,
        scores.actual_counts("confusion").alias("actual"),
        posexplode("confusion").alias("cell", "n_rows"),
    )
    label = (col("cell") / N_LABELS).cast("int")
    return cells.select(
        *keys,
        label.alias("label"),
        (col("cell") % N_LABELS).alias("prediction"),
        "n_rows",
        try_divide("n_rows", get("actual", label)).alias("share_of_label"),
    )


def compute_label_metrics(predictions: DataFrame) -> DataFrame:
    """Compute test-set precision, recall and F1 per trial and label."""

    def divide_or_zero(numerator: Column, denominator: Column) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    counts = arrays_zip(
        scores.actual_counts("confusion").alias("n_actual"),
        scores.predicted_counts("confusion").alias("n_predicted"),
        scores.correct_counts("confusion").alias("n_correct"),
    )
    actual = col("n_actual")
    predicted = col("n_predicted")
    correct = col("n_correct")
    return (
        compute_confusion_matrices(held_out(predictions), ["trial_id"])
        .select("trial_id", posexplode(counts).alias("label", "counts"))
        .select("trial_id", "label", "counts.*")
        .withColumns(
            {
                "label_precision": divide_or_zero(correct, predicted),
                "label_recall": divide_or_zero(correct, actual),
                "label_f1": divide_or_zero(2 * correct, actual + predicted),
            }
        )
    )


def compute_regional_metrics(
    predictions: DataFrame, trials: DataFrame, reports: DataFrame
) -> DataFrame:
    """Compute test-set metrics per classifier type, state and source, pooled over all trials."""
    regions = reports.select(col("id").alias("accident_id"), "state", "source")
    keys = ["classifier", "state", "source"]
    return (
        held_out(predictions)
        .join(regions, "accident_id")
        .groupBy("trial_id", "state", "source", "label", "prediction")
        .agg(count("*").alias("n"))
        .join(trials.select("trial_id", "classifier").distinct(), "trial_id")
        .groupBy(*keys)
        .agg(scores.confusion("n").alias("confusion"))
        .select(
            *keys,
            scores.n_rows("confusion").alias("n_rows"),
            scores.n_too_low("confusion").alias("n_too_low"),
            scores.n_too_high("confusion").alias("n_too_high"),
            scores.accuracy("confusion").alias("accuracy"),
            scores.weighted_f1("confusion").alias("f1"),
        )
    )


def compute_pairwise_agreement(predictions: DataFrame, trials: DataFrame) -> DataFrame:
    """Count agreements and correct predictions on shared accidents for each trial pair in a run.

    To avoid a self-join on predictions, a run's trials are hashed into blocks. The predictions of
    two blocks for one accident form a pattern of bounded length. Most accidents share a few
    patterns, so patterns are counted and trials are compared once per distinct pattern.
    """
    test_predictions = checkpointed(held_out(predictions))
    block = col("block")
    other_block = col("other_block")
    is_correct = (col("prediction") == col("label")).alias("is_right")
    prediction_struct = struct("trial_id", "block", "prediction", is_correct)
    patterns = (
        skew_aware_join(
            test_predictions,
            _assign_trial_blocks(test_predictions, trials),
            ["trial_id"],
            "accident_id",
        )
        .withColumn("other_block", explode(sequence(lit(0), col("n_blocks") - 1)))
        .withColumn(
            "blocks", array(least(block, other_block), greatest(block, other_block))
        )
        .groupBy("run_id", "accident_id", "blocks")
        .agg(sort_array(collect_list(prediction_struct)).alias("answers"))
        .filter(size("answers") > 1)
        .groupBy("run_id", "blocks", "answers")
        .agg(count("*").alias("n"))
    )

    def count_accidents_where(condition: str) -> Column:
        return expr(f"sum(if({condition}, n, 0))")

    subsequent_predictions = F.slice("answers", col("place") + 2, size("answers"))
    return (
        patterns.select("*", posexplode("answers").alias("place", "a"))
        .select(
            "run_id", "blocks", "n", "a", explode(subsequent_predictions).alias("b")
        )
        .filter("blocks[0] = blocks[1] OR a.block != b.block")
        .withColumns({"trial_a": col("a.trial_id"), "trial_b": col("b.trial_id")})
        .groupBy("trial_a", "trial_b", "run_id")
        .agg(
            F.sum("n").alias("n_shared"),
            count_accidents_where("a.prediction = b.prediction").alias("n_agree"),
            count_accidents_where("a.is_right AND b.is_right").alias("n_both_right"),
            count_accidents_where("a.is_right AND NOT b.is_right").alias(
                "n_only_a_right"
            ),
            count_accidents_where("b.is_right AND NOT a.is_right").alias(
                "n_only_b_right"
            ),
        )
    )


def _assign_trial_blocks(predictions: DataFrame, trials: DataFrame) -> DataFrame:
    """Return ``run_id``, ``n_blocks`` and ``block`` for each logged trial that has predictions."""
    trial_ids = predictions.select("trial_id").distinct()
    trial_runs = (
        trials.select("trial_id", "run_id")
        .distinct()
        .join(trial_ids, "trial_id", "left_semi")
    )
    trial_runs = checkpointed(trial_runs)
    block_counts = trial_runs.groupBy("run_id").agg(
        ceil(count("*") / TRIALS_PER_BLOCK).alias("n_blocks")
    )
    joined = skew_aware_join(trial_runs, block_counts, ["run_id"], "trial_id")
    return joined.withColumn("block", pmod(xxhash64("trial_id"), "n_blocks"))
