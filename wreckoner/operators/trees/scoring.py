"""Batch inference with trees and forests stored as node tables.

Models up to ``MAX_BROADCAST_ENTRIES`` are broadcast, and rows are scored without a shuffle. Larger
models remain DataFrames and are joined to the rows one tree level at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    avg,
    col,
    count_if,
    explode,
    get,
    inline,
    lit,
    min_by,
    sequence,
    size,
    struct,
    when,
)

from wreckoner.arrays import matrix_to_list_array
from wreckoner.functions import scores
from wreckoner.functions.features import (
    as_doubles,
    feature_array,
    has_required_codes,
    is_complete,
    has_valid_label,
)
from wreckoner.operators.keyed import salted_left_join
from wreckoner.operators.trees.catalog import SavedModel, collect_saved_models
from wreckoner.operators.trees.layout import (
    TREE_KEYS,
    is_leaf,
    is_threshold_split,
    split_values,
)
from wreckoner.operators.trees.routing import Router
from wreckoner.runtime import PickledBroadcast
from wreckoner.schema import LABELS, N_LABELS
from wreckoner.sources.storage import checkpointed

# Counts nodes plus their split values; about 50 MB as arrays.
MAX_BROADCAST_ENTRIES = 1_000_000

# Mean probabilities within this tolerance are tied, since they depend on summation order.
TIE_TOLERANCE = 1e-12

# The leaf reached in the first tree, the mean leaf probabilities, and the vote count per label.
OUTCOME = "struct<node_no int, probability array<double>, votes array<int>>"

_ANSWER = "struct<model_id bigint, prediction int>"
_ROUTE = (
    "node_no",
    "left_child",
    "right_child",
    "split",
    "prediction",
    "impurity_stats",
)


@dataclass(frozen=True)
class BroadcastScorer:
    """Scores each batch of rows against a broadcast copy of the model."""

    model: SavedModel
    router: PickledBroadcast[Router]

    def score(self, rows: DataFrame, row_id: str) -> DataFrame:
        """Add an ``OUTCOME`` column; null where one of the model's features is missing."""
        broadcast_router = self.router

        @arrow_udf(OUTCOME)
        def score_batch(*columns: pa.Array) -> pa.Array:
            router = broadcast_router.value
            leaves, is_missing = router.leaves(columns)
            votes = np.eye(N_LABELS, dtype=np.int32)[router.prediction].take(
                leaves, axis=0
            )
            return pa.StructArray.from_arrays(
                [
                    pa.array(router.node_no[leaves[0]]),
                    matrix_to_list_array(
                        router.shares.take(leaves, axis=0).mean(axis=0)
                    ),
                    matrix_to_list_array(votes.sum(axis=0, dtype=np.int32)),
                ],
                names=["node_no", "probability", "votes"],
                mask=pa.array(is_missing),
            )

        return rows.withColumn(
            "outcome", score_batch(*as_doubles(self.model.feature_names))
        )

    def predict(self, rows: DataFrame, row_id: str, name: str) -> DataFrame:
        """Add only a single tree's predicted label, which is cheaper to return from the UDF."""
        broadcast_router = self.router

        @arrow_udf("int")
        def predict_batch(*columns: pa.Array) -> pa.Array:
            leaves, is_missing = broadcast_router.value.leaves(columns)
            return pa.array(
                broadcast_router.value.prediction[leaves[0]], mask=is_missing
            )

        return rows.withColumn(
            name, predict_batch(*as_doubles(self.model.feature_names))
        )


@dataclass(frozen=True)
class JoinScorer:
    """Scores with one join per level, salted to avoid skew since all rows start at the root."""

    model: SavedModel
    nodes: DataFrame

    def score(self, rows: DataFrame, row_id: str) -> DataFrame:
        """Add an ``OUTCOME`` column; null where one of the model's features is missing."""
        return rows.join(
            aggregate_outcomes(self.visits(rows, row_id), row_id), row_id, "left"
        )

    def visits(self, rows: DataFrame, row_id: str) -> DataFrame:
        """Return the nodes on the decision paths of each row with no missing features.

        ``came_by`` is the index of the parent's split feature, or -1 at the root.
        """
        features = self.model.feature_names
        max_tree_no = self.nodes.agg(F.max("tree_no")).first()[0]
        frontier_df = rows.filter(is_complete(features)).select(
            row_id,
            feature_array(features).alias("values"),
            explode(sequence(lit(0), lit(max_tree_no))).alias("tree_no"),
            lit(0).alias("node_no"),
            lit(-1).alias("came_by"),
        )
        value = get("values", col("split.feature_index"))
        goes_left = when(
            is_threshold_split(), value <= get(split_values(), 0)
        ).otherwise(array_contains(split_values(), value))
        child = when(goes_left, col("left_child")).otherwise(col("right_child"))
        child_cols = {"node_no": child, "came_by": col("split.feature_index")}
        level_dfs = []
        while not level_dfs or not frontier_df.isEmpty():
            level_df = checkpointed(
                salted_left_join(
                    frontier_df, self.nodes, ["tree_no", "node_no"], row_id
                )
            )
            level_dfs.append(level_df.drop("values"))
            frontier_df = (
                level_df.filter(~is_leaf())
                .withColumns(child_cols)
                .select(*frontier_df.columns)
            )
        return reduce(DataFrame.unionByName, level_dfs)

    def predict(self, rows: DataFrame, row_id: str, name: str) -> DataFrame:
        """Add only a single tree's predicted label."""
        scored_df = self.score(rows, row_id)
        return scored_df.withColumn(name, scores.index_of_max("outcome.votes")).drop(
            "outcome"
        )


Scorer = BroadcastScorer | JoinScorer


def aggregate_outcomes(paths_df: DataFrame, row_id: str) -> DataFrame:
    """Aggregate the leaves of each row's decision paths into an ``OUTCOME``."""
    counts = [col("impurity_stats")[label] for label in LABELS]
    outcome = struct(
        min_by("node_no", "tree_no"),
        array(*(avg(count / sum(counts)) for count in counts)),
        array(*(count_if(col("prediction") == label) for label in LABELS)),
    )
    return (
        paths_df.filter(is_leaf())
        .groupBy(row_id)
        .agg(outcome.cast(OUTCOME).alias("outcome"))
    )


def load_scorers(chosen: DataFrame, nodes: DataFrame) -> list[Scorer]:
    """Load a scorer for each model in ``chosen``, a small subset of the model registry."""
    models = collect_saved_models(chosen)
    model_nodes_df = _filter_nodes_by_model(nodes, models).select(*TREE_KEYS, *_ROUTE)
    n_entries = model_nodes_df.agg(F.sum(size(split_values()) + 1)).first()[0] or 0
    if n_entries > MAX_BROADCAST_ENTRIES:
        return [
            JoinScorer(model, _filter_nodes_by_model(model_nodes_df, [model]))
            for model in models
        ]
    table = model_nodes_df.toArrow()
    routers = [
        Router.of(table.filter(pc.field("model_id") == model.model_id))
        for model in models
    ]
    return [
        BroadcastScorer(model, PickledBroadcast(nodes.sparkSession, router))
        for model, router in zip(models, routers)
    ]


def load_scorer(chosen: DataFrame, nodes: DataFrame) -> Scorer | None:
    """Load the scorer for the single model in ``chosen``, or return None if it is empty."""
    return next(iter(load_scorers(chosen, nodes)), None)


def tree_predictions(
    featured: DataFrame, tree: Scorer | None, row_id: str = "id"
) -> DataFrame:
    """Add ``model_id``, the leaf's ``node_no``, ``predicted_severity`` and ``probability``.

    The last three are null where a feature is missing. The result is empty if ``tree`` is None.
    """
    scored_df = _score_rows(featured, tree, row_id)
    return scored_df.withColumn("predicted_severity", scores.index_of_max("votes") + 1)


def forest_predictions(featured: DataFrame, forest: Scorer | None) -> DataFrame:
    """Return the predicted severity and its vote count for each report with no missing features."""
    complete_df = featured.filter(
        is_complete(forest.model.feature_names if forest else ())
    )
    return (
        _score_rows(complete_df, forest, "id")
        .withColumn("likeliest", scores.index_of_max("probability", TIE_TOLERANCE))
        .select(
            "id",
            "model_id",
            (col("likeliest") + 1).alias("predicted_severity"),
            "probability",
            get("votes", "likeliest").alias("n_agreeing"),
        )
    )


def backtest(featured: DataFrame, chosen: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the ``chosen`` trees' metrics on the reports, alongside their training accuracy.

    All trees share one scan of the reports.
    """
    scorers = load_scorers(chosen, nodes)
    eval_df = featured.filter(has_valid_label() & has_required_codes())
    predictions = []
    for index, scorer in enumerate(scorers):
        eval_df = scorer.predict(eval_df, "id", f"prediction_{index}")
        predictions.append(
            struct(lit(scorer.model.model_id), f"prediction_{index}").cast(_ANSWER)
        )
    prediction_array = array(*predictions).cast(f"array<{_ANSWER}>")
    metrics_df = (
        eval_df.select("label", inline(prediction_array))
        .groupBy("model_id")
        .agg(scores.confusion().alias("confusion"))
        .select("model_id", *scores.summary_metrics("confusion"))
    )
    training_accuracy_df = (
        _filter_nodes_by_model(nodes, [scorer.model for scorer in scorers])
        .groupBy("model_id")
        .agg(_training_accuracy().alias("training_accuracy"))
    )
    return (
        chosen.join(metrics_df, "model_id", "left")
        .join(training_accuracy_df, "model_id")
        .select(
            "feature_set", "model_id", "n_rows", "accuracy", "f1", "training_accuracy"
        )
        .fillna(0, "n_rows")
    )


def _training_accuracy() -> Column:
    n_correct = get("impurity_stats", col("prediction").cast("int"))
    n_rows = F.sum(when(col("node_no") == 0, col("raw_count")))
    return F.sum(when(is_leaf(), n_correct)) / n_rows


def _score_rows(rows: DataFrame, scorer: Scorer | None, row_id: str) -> DataFrame:
    if scorer is None:
        scored_df = rows.limit(0).withColumn("outcome", lit(None).cast(OUTCOME))
        model_id = None
    else:
        scored_df = scorer.score(rows, row_id)
        model_id = scorer.model.model_id
    model_id_col = lit(model_id).cast("bigint").alias("model_id")
    return scored_df.select(*rows.columns, model_id_col, "outcome.*")


def _filter_nodes_by_model(nodes: DataFrame, models: Sequence[SavedModel]) -> DataFrame:
    return nodes.filter(col("model_id").isin([model.model_id for model in models]))
