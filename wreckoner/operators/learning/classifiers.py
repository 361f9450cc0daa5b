"""MLlib classifiers with the study's fixed parameters, and helpers to fit and predict."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import pairwise

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnan, percentile_approx, when

from wreckoner.functions.features import as_doubles
from wreckoner.functions.scores import index_of_max
from wreckoner.functions.splits import SEED
from wreckoner.operators.learning.examples import Examples
from wreckoner.operators.learning.networks import fit_networks
from wreckoner.operators.sketches import N_BINS
from wreckoner.plans.feature_sets import Features
from wreckoner.plans.grids import Hyperparameters
from wreckoner.runtime import run_in_parallel
from wreckoner.schema import N_LABELS, ROAD_FLAGS
from wreckoner.sources.storage import checkpointed

TREES_PER_FOREST = 20
PERCEPTRON_ITERATIONS = 100

# Below this row count, Python task startup dominates each pass, so MLlib trains each perceptron.
FEWEST_ROWS_FOR_SHARED_PASSES = 30_000


def build_estimator(
    examples: Examples, features: Features, kind: str, params: Hyperparameters
) -> Estimator:
    """Build an unfitted ``tree``, ``forest`` or ``perceptron`` for ``build_training_vectors``."""
    if kind == "perceptron":
        return _build_perceptron(len(features), **params)
    tree_params = {
        "maxDepth": params["max_depth"],
        "minInstancesPerNode": params["min_instances"],
        "maxBins": get_required_bins(examples, features),
        "impurity": "gini",
        "seed": SEED,
    }
    if kind == "forest":
        return RandomForestClassifier(numTrees=TREES_PER_FOREST, **tree_params)
    if kind == "tree":
        return DecisionTreeClassifier(**tree_params)
    raise ValueError(f"unknown classifier {kind!r}")


def vectors(examples: Examples, features: Features, kind: str) -> DataFrame:
    """Assemble the usable rows into feature vectors for a classifier of this ``kind``."""
    return examples.vectors(features, categories=kind != "perceptron")


def build_training_vectors(
    examples: Examples, features: Features, kind: str
) -> DataFrame:
    """Return the training split's ``label`` and ``features`` for a classifier of this ``kind``."""
    vectors_df = vectors(
        _prepare_training_examples(examples, features, kind), features, kind
    )
    return vectors_df.filter(col("split") == "train").select("label", "features")


def select_training_columns(
    examples: Examples, features: Features, kind: str
) -> DataFrame:
    """Return the same rows as ``build_training_vectors``, with one double column per feature."""
    usable_df = _prepare_training_examples(examples, features, kind).usable(features)
    return usable_df.filter(col("split") == "train").select(
        "label", *as_doubles(features)
    )


def fit_perceptrons(
    examples: Examples, features: Features, param_grid: Sequence[Hyperparameters]
) -> list[Model]:
    """Fit one perceptron per ``param_grid`` entry on the training split of cached examples."""
    estimators = [
        build_estimator(examples, features, "perceptron", params)
        for params in param_grid
    ]
    if examples.n_rows >= FEWEST_ROWS_FOR_SHARED_PASSES:
        return fit_networks(
            select_training_columns(examples, features, "perceptron"), estimators
        )
    # Truncate the lineage: a fit runs hundreds of short jobs that would each carry the full plan.
    train_df = checkpointed(build_training_vectors(examples, features, "perceptron"))
    return run_in_parallel(
        examples.spark, lambda estimator: estimator.fit(train_df), estimators
    )


def fit(
    examples: Examples, features: Features, kind: str, params: Hyperparameters
) -> Model:
    """Fit a single model on the training split of cached examples."""
    if kind == "perceptron":
        return fit_perceptrons(examples, features, [params])[0]
    estimator = build_estimator(examples, features, kind, params)
    return estimator.fit(build_training_vectors(examples, features, kind))


def predict(
    examples: Examples, features: Features, kind: str, params: Hyperparameters
) -> DataFrame:
    """Fit on the training split and return ``prediction`` and ``probability`` for all splits."""
    with examples.cached() as cached_examples:
        model = fit(cached_examples, features, kind, params)
    return (
        model.transform(vectors(examples, features, kind))
        .withColumn("probability", vector_to_array("probability"))
        .withColumn("prediction", index_of_max("probability"))
        .select("id", "split", "label", "prediction", "probability")
    )


def get_required_bins(examples: Examples, features: Features) -> int:
    """Return ``maxBins``, which applies to all features and must cover every categorical level."""
    return max(N_BINS, *(examples.levels(feature) or 0 for feature in features))


def _prepare_training_examples(
    examples: Examples, features: Features, kind: str
) -> Examples:
    if kind != "perceptron" and get_required_bins(examples, features) > N_BINS:
        return _quantize_continuous_features(examples, features)
    return examples


def _quantize_continuous_features(examples: Examples, features: Features) -> Examples:
    """Round continuous features to the nearest of 32 quantiles to cap their bin count.

    MLlib places split thresholds midway between adjacent values, exactly on the rounding
    boundaries. The fitted tree therefore routes raw and quantized values identically.
    """
    continuous_cols = [
        name for name in features if name not in (*ROAD_FLAGS, *examples.n_levels)
    ]
    if not continuous_cols:
        return examples
    probs = [(i + 0.5) / N_BINS for i in range(N_BINS)]
    train_df = examples.usable(features).filter(col("split") == "train")
    quantiles = train_df.agg(
        *(percentile_approx(name, probs) for name in continuous_cols)
    ).first()

    def quantize(name: str, values: list[float]) -> Column:
        thresholds = ", ".join(
            f"{(low + high) / 2!r}d" for low, high in pairwise(values)
        )
        bin_index = f"size(filter(array({thresholds}), cut -> cut < `{name}`))"
        return expr(
            f"array({', '.join(f'{value!r}d' for value in values)})[{bin_index}]"
        )

    quantized_cols = {
        name: when(
            ~isnan(name) & col(name).isNotNull(), quantize(name, sorted(set(values)))
        )
        for name, values in zip(continuous_cols, quantiles)
        if values
    }
    return replace(examples, rows=examples.rows.withColumns(quantized_cols))


def _build_perceptron(n_inputs: int, hidden_layers: Sequence[int]) -> Estimator:
    return MultilayerPerceptronClassifier(
        layers=[n_inputs, *hidden_layers, N_LABELS],
        maxIter=PERCEPTRON_ITERATIONS,
        seed=SEED,
    )
