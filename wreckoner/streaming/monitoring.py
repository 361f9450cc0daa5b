"""Monitor tuning runs and their models by streaming their logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, struct, to_date, when

from wreckoner.functions import scores
from wreckoner.operators.evaluation import compute_confusion_matrices, held_out
from wreckoner.operators.keyed import first_per_key
from wreckoner.operators.trial_log import SEARCH, is_scored
from wreckoner.streaming.runs import BatchTable, CompactedTable, StreamingJob


def daily_scores(predictions: DataFrame, output_dir: str) -> StreamingJob:
    """Maintain each trial's daily test accuracy and F1 in the ``scores`` table."""
    keys = ["trial_id", "scored_day"]
    test_df = held_out(predictions, to_date("scored_at").alias("scored_day"))
    updates = compute_confusion_matrices(test_df, keys).select(
        *keys, *scores.summary_metrics("confusion")
    )
    return _build_upsert_stream(updates, keys, output_dir, "scores")


def run_leaders(trials: DataFrame, output_dir: str) -> StreamingJob:
    """Maintain each run's progress and best trial in the ``leaders`` table."""
    ranking_key = struct(
        (-col("testing_f1")).alias("shortfall"),
        "grid_index",
        col("trial_id").alias("best_trial_id"),
        col("classifier").alias("best_classifier"),
        col("feature_set").alias("best_feature_set"),
        col("testing_f1").alias("best_f1"),
    )
    trial_results = trials.select(
        "trial_id", *SEARCH, "grid_index", "testing_f1", "finished_at"
    )
    updates = (
        trial_results.dropDuplicates(["trial_id"])
        .groupBy("run_id")
        .agg(
            count("*").alias("n_trials"),
            count_if(~is_scored()).alias("n_failed"),
            F.max("finished_at").alias("last_finished"),
            F.min(when(is_scored(), ranking_key)).alias("leader"),
        )
        .select("*", "leader.*")
        .drop("leader", "shortfall", "grid_index")
    )
    return _build_upsert_stream(updates, ["run_id"], output_dir, "leaders")


def _build_upsert_stream(
    updates: DataFrame, keys: Sequence[str], output_dir: str, table_name: str
) -> StreamingJob:
    """Upsert by key: each batch writes only changed rows, and reads return the latest per key."""

    def add_batch_no(df: DataFrame, batch_no: int) -> DataFrame:
        return df.withColumn("changed_in", lit(batch_no).cast("bigint"))

    batches = BatchTable(
        updates.sparkSession,
        f"{output_dir}/{table_name}",
        add_batch_no(updates, 0).schema,
    )
    table = CompactedTable(
        batches, lambda df: first_per_key(df, keys, desc("changed_in"))
    )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        table.write(add_batch_no(batch_df, batch_no), batch_no)

    return StreamingJob(
        updates, output_dir, process_batch, lambda: table.current().drop("changed_in")
    )
