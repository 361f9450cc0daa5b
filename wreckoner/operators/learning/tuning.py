"""Grid searches that minimize model fits and evaluate all grid points in one scan.

Trees grow level by level, so a shallow tree is a truncation of a deeper one. A grid over depths
therefore only fits its maximum depth, and the trees or forests for all leaf sizes grow together.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, lit, posexplode, when

from wreckoner.functions import scores
from wreckoner.functions.features import is_complete
from wreckoner.operators.learning.binned_forests import FittedForests
from wreckoner.operators.learning.boosting import fit_boosted
from wreckoner.operators.learning.classifiers import (
    build_estimator,
    fit,
    fit_perceptrons,
    vectors,
)
from wreckoner.operators.learning.examples import Examples
from wreckoner.operators.learning.forest_growth import grow_forests
from wreckoner.operators.learning.grown_models import to_mllib_model
from wreckoner.operators.learning.tree_growth import grow_trees
from wreckoner.plans.feature_sets import Features, FeatureSets
from wreckoner.plans.grids import HYPERPARAMETER_TYPES, Grid, Hyperparameters
from wreckoner.runtime import run_in_parallel
from wreckoner.schema import N_LABELS
from wreckoner.sources.tables import create_small_dataframe

TEST_METRIC_COLUMNS = ["n_rows", "confusion", "testing_f1", "testing_accuracy"]
TRAINING_METRIC_COLUMNS = ["training_f1", "training_accuracy"]

# MLlib caches a separate copy of the training data for each fit. Concurrent fits are limited so
# that their copies together stay within this per-core budget.
CACHE_BYTES_PER_CORE = 256 << 20


class _FitResult(NamedTuple):
    predicted: DataFrame
    grown: FittedForests | None = None


@dataclass(frozen=True)
class GridSearchResult:
    """The result of a grid search on one feature set.

    ``table`` has one row per grid point: ``grid_index``, the hyperparameters,
    ``TEST_METRIC_COLUMNS``, ``training_confusion``, ``TRAINING_METRIC_COLUMNS`` and ``best_model``.
    Training metrics are null unless the grid requests them. ``predicted`` holds the usable rows
    with their ``split`` and the ``predictions`` for all grid points. ``grown`` holds the trees or
    forests fitted on ``examples``.
    """

    grid: Grid
    features: Features
    table: DataFrame
    best_index: int
    examples: Examples
    predicted: DataFrame
    grown: FittedForests | None

    @property
    def best_settings(self) -> Hyperparameters:
        """The hyperparameters with the highest held-out F1. Ties go to the first grid point."""
        return self.grid.points[self.best_index]

    @property
    def winner(self) -> DataFrame:
        """The results row for the best hyperparameters."""
        return self.table.filter(col("best_model") == 1).drop("best_model")

    def fit_winner(self, examples: Examples) -> Model:
        """Return an MLlib model with the best hyperparameters, reusing fitted trees if possible."""
        fit_args = examples, self.features, self.grid.classifier, self.best_settings
        if self.grown and examples is self.examples and self.best_settings["max_depth"]:
            return to_mllib_model(
                examples.spark, self.grown, build_estimator(*fit_args)
            )
        return fit(*fit_args)


def run_grid_search(
    examples: Examples, features: Features, grid: Grid, held_out: str = "test"
) -> GridSearchResult:
    """Fit ``grid`` on the training split of cached examples and evaluate it on ``held_out``."""
    return run_grid_searches(examples, {"only": features}, grid, held_out)["only"]


def run_grid_searches(
    examples: Examples, feature_sets: FeatureSets, grid: Grid, held_out: str = "test"
) -> dict[str, GridSearchResult]:
    """Like ``run_grid_search``, for multiple feature sets, each on its own usable rows."""
    fit_results = _PREDICTORS[grid.classifier](examples, feature_sets, grid)
    scored_splits = [held_out, "train"] if grid.training_scores else [held_out]
    search_df = examples.usable(()).filter(col("split").isin("train", held_out))
    counts_df = search_df.agg(
        *(count_if(is_complete(features)) for features in feature_sets.values())
    )
    n_rows = dict(zip(feature_sets, counts_df.first()))

    def evaluate(name: str) -> GridSearchResult:
        scored_df = fit_results[name].predicted.filter(col("split").isin(scored_splits))
        matrices = _collect_confusion_matrices(scored_df, len(grid.points))
        results_df, best_index = _build_results_table(
            examples.spark, grid, n_rows[name], matrices
        )
        return GridSearchResult(
            grid,
            feature_sets[name],
            results_df,
            best_index,
            examples,
            *fit_results[name],
        )

    return dict(
        zip(feature_sets, run_in_parallel(examples.spark, evaluate, feature_sets))
    )


def run_grid_search_with_validation(
    examples: Examples, features: Features, grid: Grid
) -> DataFrame:
    """Tune on the validation split, then evaluate only the best model on the test split."""
    result = run_grid_search(examples, features, grid, held_out="validation")
    test_df = result.predicted.filter(col("split") == "test")
    predictions_df = test_df.select(
        "label", col("predictions")[result.best_index].alias("prediction")
    )
    matrix = predictions_df.agg(scores.confusion()).first()[0]
    results_df = result.table.select(
        "grid_index",
        *grid.axes,
        (col("n_rows") + sum(matrix)).alias("n_rows"),
        col("confusion").alias("validation_confusion"),
        col("testing_f1").alias("validation_f1"),
        "best_model",
        when(col("best_model") == 1, lit(matrix).cast("array<bigint>")).alias(
            "confusion"
        ),
    )
    return results_df.withColumns(_build_metric_columns("confusion", "testing"))


def _collect_confusion_matrices(scored_df: DataFrame, n_points: int) -> np.ndarray:
    """Collect the held-out and training confusion matrices for each grid point.

    Grouping by a single flat cell index keeps the aggregation cheap.
    """
    matrices = np.zeros((n_points, 2, N_LABELS, N_LABELS), dtype=np.int64)
    matrix_row = (col("split") == "train").cast("int") * N_LABELS + col("label")
    exploded_df = scored_df.withColumn("line", matrix_row).select(
        "line", posexplode("predictions")
    )
    flat_index = col("pos") * matrices[0].size + col("line") * N_LABELS + col("col")
    for index, count in exploded_df.groupBy(flat_index).count().collect():
        matrices.flat[index] = count
    return matrices


def _build_results_table(
    spark: SparkSession, grid: Grid, n_rows: int, matrices: np.ndarray
) -> tuple[DataFrame, int]:
    """Return the results table and best grid index from held-out and training confusion matrices."""
    params_schema = ", ".join(
        f"{name} {HYPERPARAMETER_TYPES[name]}" for name in grid.axes
    )
    counts_df = create_small_dataframe(
        spark,
        (
            (index, *point.values(), n_rows, pair[0].ravel(), pair[1].ravel())
            for index, (point, pair) in enumerate(zip(grid.points, matrices))
        ),
        f"grid_index int, {params_schema}, n_rows bigint,"
        " confusion array<bigint>, training_confusion array<bigint>",
    )
    results_df = counts_df.withColumns(
        {
            **_build_metric_columns("confusion", "testing"),
            **_build_metric_columns("training_confusion", "training"),
        }
    ).select(
        "grid_index",
        *grid.axes,
        *TEST_METRIC_COLUMNS,
        "training_confusion",
        *TRAINING_METRIC_COLUMNS,
    )
    best_index = max(
        results_df.collect(), key=lambda row: (row.testing_f1 or 0, -row.grid_index)
    ).grid_index
    is_best = (col("grid_index") == best_index).cast("int")
    return results_df.withColumn("best_model", is_best), best_index


def _build_metric_columns(confusion_col: str, prefix: str) -> dict[str, Column]:
    return {
        f"{prefix}_f1": scores.weighted_f1(confusion_col),
        f"{prefix}_accuracy": scores.accuracy(confusion_col),
    }


def get_max_concurrent_fits(examples: Examples, feature_sets: FeatureSets) -> int:
    """Return how many fits can cache their own copy of the training data concurrently."""
    row_bytes = 8 * max(map(len, feature_sets.values())) + 64
    cache_budget = CACHE_BYTES_PER_CORE * examples.spark.sparkContext.defaultParallelism
    return max(1, cache_budget // max(1, examples.n_rows * row_bytes))


def _predict_with_trees(
    examples: Examples, feature_sets: FeatureSets, grid: Grid
) -> dict[str, _FitResult]:
    grow = grow_forests if grid.classifier == "forest" else grow_trees

    def fit_and_predict(features: Features) -> _FitResult:
        forests = grow(
            examples, features, grid.axes["max_depth"], grid.axes["min_instances"]
        )
        predictions = forests.predictions(grid.points)
        return _FitResult(
            examples.usable(features).withColumn("predictions", predictions), forests
        )

    return dict(
        zip(
            feature_sets,
            run_in_parallel(examples.spark, fit_and_predict, feature_sets.values()),
        )
    )


def _predict_with_perceptrons(
    examples: Examples, feature_sets: FeatureSets, grid: Grid
) -> dict[str, _FitResult]:
    output_cols = [f"prediction_{index}" for index in range(len(grid.points))]
    prediction_dfs = {}
    for name, features in feature_sets.items():
        df = vectors(examples, features, "perceptron")
        for output_col, model in zip(
            output_cols, fit_perceptrons(examples, features, grid.points)
        ):
            model.setPredictionCol(output_col).setRawPredictionCol(
                ""
            ).setProbabilityCol("")
            df = model.transform(df)
        prediction_dfs[name] = df.withColumn(
            "predictions", array(*output_cols).cast("array<int>")
        )
    return {name: _FitResult(df) for name, df in prediction_dfs.items()}


def _predict_with_boosting(
    examples: Examples, feature_sets: FeatureSets, grid: Grid
) -> dict[str, _FitResult]:
    prediction_dfs = {
        name: examples.usable(model.features).withColumn(
            "predictions", model.predictions(grid.points)
        )
        for name, model in fit_boosted(examples, feature_sets, grid.points).items()
    }
    return {name: _FitResult(df) for name, df in prediction_dfs.items()}


# Each predictor fits a grid and returns, per feature set, the usable rows with one prediction
# per grid point.
_PREDICTORS = {
    "tree": _predict_with_trees,
    "forest": _predict_with_trees,
    "perceptron": _predict_with_perceptrons,
    "boosted": _predict_with_boosting,
}
