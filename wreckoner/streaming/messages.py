"""Features and predictions for the feed of new and corrected reports.

Category counts and the selected model are saved on the first run and reloaded on restart, so
results stay consistent even if reports or models have been added in the meantime.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from wreckoner.functions.features import feature_array, is_complete, has_valid_label
from wreckoner.operators.codes import build_category_encoder, count_categories
from wreckoner.operators.preparation import FEATURE_SOURCE_COLUMNS, with_features
from wreckoner.operators.trees.scoring import load_scorer, tree_predictions
from wreckoner.plans.feature_sets import STANDARD_FEATURES
from wreckoner.runtime import cached
from wreckoner.sources.storage import write_table_if_absent
from wreckoner.streaming.runs import BatchTable, StreamingJob

_VECTORS_SCHEMA = "message_id bigint, id string, label int, features array<double>"
_PREDICTIONS_SCHEMA = """
    message_id bigint, id string, severity int, model_id bigint, node_no int, predicted_severity int
"""


def vectorize(feed: DataFrame, reports: DataFrame, output_dir: str) -> StreamingJob:
    """Append the standard features of each complete message to the ``vectors`` table."""

    def build_vectors(features_df: DataFrame) -> DataFrame:
        return features_df.filter(is_complete(STANDARD_FEATURES)).withColumns(
            {
                "label": when(has_valid_label(), col("label")),
                "features": feature_array(STANDARD_FEATURES),
            }
        )

    table = BatchTable(feed.sparkSession, f"{output_dir}/vectors", _VECTORS_SCHEMA)
    return _build_message_stream(feed, reports, output_dir, build_vectors, table)


def score(
    feed: DataFrame,
    reports: DataFrame,
    selected_model: DataFrame,
    nodes: DataFrame,
    output_dir: str,
) -> StreamingJob:
    """Append the selected tree's prediction for each message to the ``predictions`` table."""
    scorer = load_scorer(
        write_table_if_absent(selected_model, f"{output_dir}/model"), nodes
    )
    predict = partial(tree_predictions, tree=scorer, row_id="message_id")
    table = BatchTable(
        feed.sparkSession, f"{output_dir}/predictions", _PREDICTIONS_SCHEMA
    )
    return _build_message_stream(feed, reports, output_dir, predict, table)


def _build_message_stream(
    feed: DataFrame,
    reports: DataFrame,
    output_dir: str,
    transform: Callable[[DataFrame], DataFrame],
    table: BatchTable,
) -> StreamingJob:
    """Deduplicate messages, add features, apply ``transform`` and append to ``table``."""
    encoder = build_category_encoder(
        write_table_if_absent(
            count_categories(reports), f"{output_dir}/category_counts"
        )
    )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        # Stateful deduplication must run exactly once, whatever ``transform`` reads or skips.
        with cached(batch_df):
            table.write(
                transform(with_features(batch_df, encoder, "message_id")), batch_no
            )

    messages = feed.select("message_id", "id", *FEATURE_SOURCE_COLUMNS)
    return StreamingJob(
        messages.dropDuplicates(["message_id"]), output_dir, process_batch, table.rows
    )
