"""Compare jointly trained decision trees with individual MLlib fits."""

from dataclasses import replace

import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from tests import made_up
from wreckoner.functions import scores
from wreckoner.functions.splits import TRAIN_VALIDATION_TEST
from wreckoner.operators.learning import classifiers
from wreckoner.operators.learning.examples import Examples
from wreckoner.operators.learning.tuning import (
    run_grid_search,
    run_grid_search_with_validation,
)
from wreckoner.plans.grids import Grid
from wreckoner.sources.tables import read_table

FEATURES = ("start_lat", "start_lng", "temperature_f", "junction", "bump", "source_id")
GRID = Grid(
    "tree", {"max_depth": (8,), "min_instances": (1, 3, 25)}, training_scores=True
)


def fail(*_):
    raise AssertionError("a tree was fitted on its own")


def make_synthetic_examples(spark, input_dir, n_rows):
    made_up.write_tables(input_dir, accidents=made_up.make_learnable_reports(n_rows))
    return Examples.of(read_table(spark, str(input_dir), "accidents")).cached()


def mllib_confusion_matrices(examples, features, params):
    """Fit a reference MLlib tree and return its confusion matrix for each data split."""
    model = classifiers.fit(examples, features, "tree", params)
    by_split = model.transform(examples.vectors(features)).groupBy("split")
    return dict(by_split.agg(scores.confusion()).collect())


@pytest.mark.parametrize(
    "n_rows, features",
    [
        (14, FEATURES),
        (900, (*FEATURES, "state_id")),
        (900, ("state_id",)),
        (40_000, FEATURES),
    ],
)
def test_jointly_trained_trees_match_separate_fits(
    spark, tmp_path, monkeypatch, n_rows, features
):
    with make_synthetic_examples(spark, tmp_path, n_rows) as examples:
        expected = [
            mllib_confusion_matrices(examples, features, params)
            for params in GRID.points
        ]
        monkeypatch.setattr(DecisionTreeClassifier, "fit", fail)
        actual = run_grid_search(examples, features, GRID).table.collect()
    assert [
        {"train": row.training_confusion, "test": row.confusion} for row in actual
    ] == expected


def test_best_validation_model_is_scored_on_test_set_without_refit(
    spark, tmp_path, monkeypatch
):
    grid = Grid("tree", {"max_depth": (0, 3), "min_instances": (1, 25)})
    with make_synthetic_examples(spark, tmp_path, 900) as examples:
        examples = replace(examples, shares=TRAIN_VALIDATION_TEST)
        with monkeypatch.context() as patch:
            patch.setattr(DecisionTreeClassifier, "fit", fail)
            best = (
                run_grid_search_with_validation(examples, FEATURES, grid)
                .filter("best_model = 1")
                .first()
            )
        assert (
            best.confusion
            == mllib_confusion_matrices(examples, FEATURES, best.asDict())["test"]
        )
