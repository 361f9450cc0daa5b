"""A quality classifier that learns from few labels by co-training (Blum and Mitchell, 1998).

One classifier uses content features and the other metadata features. In each round both score all
unlabelled documents, and each is then refitted with the other's high-confidence pseudo-labels. Both
are calibrated on held-out true labels, so an uninformative view is rarely confident and produces
few pseudo-labels. The final score combines their log odds, assuming conditional independence.

Features are extracted once for all rounds. Only bounded training samples are collected to the driver.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    btrim,
    col,
    count,
    expr,
    lit,
    octet_length,
)

from wreckoner.llm.batches import iter_text_slices
from wreckoner.llm.columns import assign_group, row_struct
from wreckoner.llm.logistic import (
    LinearModel,
    WeightedSample,
    base_log_odds,
    fit_calibrated,
    probability,
)
from wreckoner.llm.quality_views import (
    VIEWS,
    extract_content_features,
    content_view,
    encode_metadata_features,
    metadata_view,
    decode_view_features,
)
from wreckoner.operators.skew import skew_aware_join
from wreckoner.runtime import register_module_by_value
from wreckoner.sources.storage import scratch_tables

register_module_by_value(__name__)

_SCORE_COLUMNS = ("content_score", "metadata_score", "quality_score")
# Ridge penalties: content features are small fractions, and metadata features are indicators.
_L2_PENALTIES = {"content": 0.003, "metadata": 3.0}
_SAMPLE_HASH_BUCKETS = 1 << 40


@dataclass(frozen=True)
class CoTrainingConfig:
    """Hyperparameters for co-training.

    Each fit uses at most ``max_labelled`` true labels and ``max_guessed`` pseudo-labels, both
    hash-sampled from all documents. A view emits a pseudo-label when its class probability is at
    least ``confidence``. The total weight of the pseudo-labels is capped at ``guessed_weight``
    times that of the true labels.
    """

    metadata_columns: Sequence[str] = ("source", "lang")
    rounds: int = 3
    confidence: float = 0.95
    max_labelled: int = 20_000
    max_guessed: int = 10_000
    guessed_weight: float = 0.25


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier per view, with each view's pseudo-label count per round."""

    views: Mapping[str, LinearModel]
    base_log_odds: float
    metadata_columns: Sequence[str]
    passed_on: Sequence[Mapping[str, int]] = ()

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add content_score, metadata_score, quality_score and ``accepted``, without a shuffle.

        Scores are probabilities of good quality, and ``threshold`` is inclusive. Null, empty and
        blank texts score 0. A null in the metadata is treated as its own category. Texts are never
        truncated, and duplicate rows get the same scores.
        """
        models, prior = self.views, self.base_log_odds

        def predict_log_odds(view: str, features: np.ndarray) -> np.ndarray:
            return (
                models[view].log_odds(features)
                if models
                else np.full(len(features), prior)
            )

        @arrow_udf(", ".join(f"{name} double" for name in _SCORE_COLUMNS))
        def score_batches(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for texts, feature_indices in batches:
                features = np.vstack(
                    [
                        extract_content_features(chunk)
                        for chunk in iter_text_slices(texts)
                    ]
                )
                content = predict_log_odds("content", features)
                metadata = predict_log_odds(
                    "metadata", encode_metadata_features(feature_indices)
                )
                probs = map(
                    probability, (content, metadata, content + metadata - prior)
                )
                yield pa.StructArray.from_arrays(list(probs), _SCORE_COLUMNS)

        scored = docs.select(
            row_struct(docs, without=(*_SCORE_COLUMNS, "accepted")),
            score_batches("text", metadata_view("text", self.metadata_columns)).alias(
                "scores"
            ),
            _has_words().alias("has_words"),
        )
        scores = [
            expr(f"if(has_words, scores.{name}, 0d) AS {name}")
            for name in _SCORE_COLUMNS
        ]
        is_accepted = col("quality_score") >= threshold
        return scored.select("row.*", *scores).withColumn("accepted", is_accepted)

    def keep_accepted(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows of ``docs`` that ``score`` accepts, unchanged."""
        rows = docs.select(
            row_struct(docs).alias("original"), "text", *self.metadata_columns
        )
        return self.score(rows, threshold).filter("accepted").select("original.*")


def co_train(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Train on ``docs``, given ``labels`` (doc_id, quality 0 or 1) for a subset of them.

    Null labels are ignored, and multiple labels for one document are averaged. Documents without
    words are excluded. Unless both classes are present, the model predicts the base rate, which
    is 0.5 when there are no labels.
    """
    with scratch_tables(docs.sparkSession, "co-training") as store:
        features = store(
            docs.filter(_has_words()).select(
                "doc_id",
                assign_group(_SAMPLE_HASH_BUCKETS, "doc_id", "text").alias("lot"),
                content_view("text").alias("content"),
                metadata_view("text", config.metadata_columns).alias("metadata"),
            )
        )
        doc_labels = labels.filter("doc_id IS NOT NULL").groupBy("doc_id")
        doc_labels = store(doc_labels.agg(avg("quality").alias("label")))
        rows = store(skew_aware_join(features, doc_labels, ["doc_id"], "lot", "left"))
        labelled = rows.filter("label IS NOT NULL")
        unlabelled = rows.filter("label IS NULL")

        sample = _collect_hash_sample(
            _filter_by_sample_hash(labelled, labelled.count(), config.max_labelled),
            config.max_labelled,
        )
        true_labels = sample["label"].to_numpy()
        if not 0 < true_labels.sum() < len(true_labels):
            return QualityModel({}, base_log_odds(true_labels), config.metadata_columns)
        labelled_samples = {
            view: _to_weighted_sample(sample, view, 1.0) for view in VIEWS
        }
        models = {
            view: fit_calibrated(labelled_samples[view], None, _L2_PENALTIES[view])
            for view in VIEWS
        }

        pseudo_label_counts = []
        for _ in range(config.rounds):
            pseudo_labels = _confident_labels(models, config.confidence)
            predictions = unlabelled.select(pseudo_labels.alias("guess"))
            counts = predictions.agg(
                *(count(f"guess.{view}").alias(view) for view in VIEWS)
            ).first()
            pseudo_label_counts.append(counts.asDict())
            refitted = {}
            for student, teacher in zip(VIEWS, reversed(VIEWS)):
                candidates = _filter_by_sample_hash(
                    unlabelled, counts[teacher], config.max_guessed
                )
                pseudo_labelled = candidates.select(
                    "lot", student, pseudo_labels[teacher].alias("label")
                ).dropna()
                pseudo_sample = (
                    _sample_pseudo_labels(
                        pseudo_labelled, student, len(true_labels), config
                    )
                    if counts[teacher]
                    else None
                )
                refitted[student] = fit_calibrated(
                    labelled_samples[student], pseudo_sample, _L2_PENALTIES[student]
                )
            models = refitted
        return QualityModel(
            models,
            base_log_odds(true_labels),
            config.metadata_columns,
            pseudo_label_counts,
        )


def _has_words() -> Column:
    return octet_length(btrim("text", lit(" \t\n\v\f\r"))) > 0


def _confident_labels(models: Mapping[str, LinearModel], confidence: float) -> Column:
    """Return a struct with each view's pseudo-label for a feature row, null below ``confidence``."""

    @arrow_udf(", ".join(f"{view} double" for view in VIEWS))
    def predict_labels(content: pa.Array, metadata: pa.Array) -> pa.Array:
        pseudo_labels = []
        for view, column in zip(VIEWS, (content, metadata)):
            probs = probability(
                models[view].log_odds(decode_view_features(view, column))
            )
            is_low_confidence = np.maximum(probs, 1 - probs) < confidence
            pseudo_labels.append(pa.array(probs.round(), mask=is_low_confidence))
        return pa.StructArray.from_arrays(pseudo_labels, VIEWS)

    # Spark would evaluate a deterministic UDF twice, in two workers: for the filter and the projection.
    return predict_labels.asNondeterministic()(*VIEWS)


def _sample_pseudo_labels(
    pseudo_labelled: DataFrame, view: str, n_labelled: int, config: CoTrainingConfig
) -> WeightedSample | None:
    sample = _collect_hash_sample(pseudo_labelled, config.max_guessed)
    if not sample:
        return None
    return _to_weighted_sample(
        sample, view, config.guessed_weight * min(n_labelled / len(sample), 1.0)
    )


def _filter_by_sample_hash(
    rows: DataFrame, n_eligible: int, sample_size: int
) -> DataFrame:
    """Filter on a sampling hash threshold that keeps about ``sample_size`` of the eligible rows."""
    return rows.filter(
        col("lot") < _SAMPLE_HASH_BUCKETS * sample_size / max(n_eligible, 1)
    )


def _collect_hash_sample(rows: DataFrame, max_rows: int) -> pa.Table:
    """Collect the rows with the lowest sampling hashes, independent of partitioning."""
    return rows.orderBy("lot").limit(max_rows).toArrow()


def _to_weighted_sample(rows: pa.Table, view: str, weight: float) -> WeightedSample:
    weights = np.full(len(rows), weight)
    return WeightedSample(
        decode_view_features(view, rows[view]), rows["label"].to_numpy(), weights
    )
