"""Per-feature contributions to a forest's prediction for each report.

Each split on a decision path changes the predicted label's probability, and that change is
attributed to the split feature. The mean root probability plus all contributions equals the mean
leaf probability.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrow_udf,
    avg,
    col,
    count_if,
    expr,
    get,
    lit,
    transform,
    when,
)

from wreckoner.arrays import matrix_to_list_array
from wreckoner.functions.features import as_doubles, is_complete
from wreckoner.functions.scores import index_of_max
from wreckoner.operators.trees.layout import is_leaf
from wreckoner.operators.trees.scoring import (
    TIE_TOLERANCE,
    BroadcastScorer,
    JoinScorer,
    Scorer,
    aggregate_outcomes,
)
from wreckoner.schema import LABELS
from wreckoner.sources.tables import create_small_dataframe

CONTRIBUTION_TOLERANCE = 1e-9

_CONTRIBUTION_SCHEMA = (
    "base_share double, final_share double, contributions array<double>"
)
_EXPLANATION_SCHEMA = f"id string, model_id bigint, predicted_severity int, {_CONTRIBUTION_SCHEMA}, top_feature string"


def explain(features_df: DataFrame, forest: Scorer | None) -> DataFrame:
    """Return the prediction, ``contributions`` (in model feature order) and ``top_feature`` (first
    on ties) for each report with no missing features. The result is empty if ``forest`` is None.
    """
    if forest is None:
        return create_small_dataframe(features_df.sparkSession, [], _EXPLANATION_SCHEMA)
    features = forest.model.feature_names
    compute_contributions = (
        _compute_contributions_by_broadcast
        if isinstance(forest, BroadcastScorer)
        else _compute_contributions_by_join
    )
    thresholded = expr(
        f"transform(contributions, c -> if(abs(c) < {CONTRIBUTION_TOLERANCE}, 0, c))"
    )
    is_top = transform("contributions", lambda c: col("largest") - c <= TIE_TOLERANCE)
    return (
        compute_contributions(features_df.filter(is_complete(features)), forest)
        .withColumn("contributions", thresholded)
        .withColumn("largest", array_max("contributions"))
        .select(
            "id",
            lit(forest.model.model_id).cast("bigint").alias("model_id"),
            (col("likeliest") + 1).alias("predicted_severity"),
            "base_share",
            "final_share",
            "contributions",
            get(lit(list(features)), array_position(is_top, True) - 1).alias(
                "top_feature"
            ),
        )
    )


def _compute_contributions_by_broadcast(
    rows: DataFrame, forest: BroadcastScorer
) -> DataFrame:
    broadcast_router = forest.router

    @arrow_udf(f"struct<likeliest int, {_CONTRIBUTION_SCHEMA}>")
    def explain_batch(*columns: pa.Array) -> pa.Array:
        router = broadcast_router.value
        leaves, _ = router.leaves(columns)
        probs = router.shares.take(leaves, axis=0).mean(axis=0)
        labels = (probs.max(axis=1, keepdims=True) - probs <= TIE_TOLERANCE).argmax(
            axis=1
        )
        return pa.StructArray.from_arrays(
            [
                pa.array(labels.astype(np.int32)),
                pa.array(router.shares[router.roots].mean(axis=0)[labels]),
                pa.array(probs[np.arange(len(labels)), labels]),
                matrix_to_list_array(router.credits(leaves, labels, len(columns))),
            ],
            names=["likeliest", "base_share", "final_share", "contributions"],
        )

    explanation = explain_batch(*as_doubles(forest.model.feature_names))
    return rows.select("id", explanation.alias("found")).select("id", "found.*")


def _compute_contributions_by_join(rows: DataFrame, forest: JoinScorer) -> DataFrame:
    """Compute contributions by adding each visited node's probability to its parent's split
    feature and subtracting it from its own.
    """
    paths_df = forest.visits(rows, "id")
    predicted_label = index_of_max("outcome.probability", TIE_TOLERANCE).alias(
        "likeliest"
    )
    counts = col("impurity_stats")
    prob = get(counts, "likeliest") / sum(counts[label] for label in LABELS)

    def compute_contribution(index: int) -> Column:
        is_incoming = col("came_by") == index
        is_outgoing = col("split.feature_index") == index
        return F.sum(
            prob * (is_incoming.cast("int") - is_outgoing.cast("int"))
        ) / count_if(is_leaf())

    contributions = array(
        *map(compute_contribution, range(len(forest.model.feature_names)))
    )
    return (
        paths_df.join(
            aggregate_outcomes(paths_df, "id").select("id", predicted_label), "id"
        )
        .groupBy("id", "likeliest")
        .agg(
            avg(when(col("node_no") == 0, prob)).alias("base_share"),
            avg(when(is_leaf(), prob)).alias("final_share"),
            contributions.alias("contributions"),
        )
    )
