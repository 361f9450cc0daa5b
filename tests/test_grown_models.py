"""Test best models reused from a grid search against separately fitted MLlib models."""

from dataclasses import replace

import pytest

from tests.test_tree_growth import FEATURES, make_synthetic_examples
from wreckoner.functions.splits import TRAIN_VALIDATION_TEST
from wreckoner.operators.learning import classifiers
from wreckoner.operators.learning.examples import Examples
from wreckoner.operators.learning.tuning import run_grid_search
from wreckoner.plans.grids import Grid
from wreckoner.sources.model_files import save_model


def fail(*_):
    raise AssertionError("the rows were read again")


def get_model_state(spark, model, output_dir):
    nodes = (
        save_model(spark, model, f"{output_dir}/model")
        .orderBy("tree_no", "node_no")
        .collect()
    )
    params = {param.name: value for param, value in model.extractParamMap().items()}
    return type(model), params, model.numFeatures, model.numClasses, nodes


@pytest.mark.parametrize("kind", ["tree", "forest"])
@pytest.mark.parametrize(
    "n_rows, features", [(14, FEATURES), (900, (*FEATURES, "state_id"))]
)
def test_best_model_matches_separate_fit_without_rereading_rows(
    spark, tmp_path, monkeypatch, kind, n_rows, features
):
    grid = Grid(kind, {"max_depth": (3, 7), "min_instances": (2, 25)})
    with make_synthetic_examples(spark, tmp_path, n_rows) as examples:
        search_result = run_grid_search(examples, features, grid)
        for index in (1, 2):
            expected = classifiers.fit(examples, features, kind, grid.points[index])
            with monkeypatch.context() as patch:
                patch.setattr(Examples, "usable", fail)
                best_model = replace(search_result, best_index=index).fit_winner(
                    examples
                )
            assert get_model_state(spark, best_model, tmp_path) == get_model_state(
                spark, expected, tmp_path
            )


def test_best_model_is_refit_on_different_examples(spark, tmp_path):
    params = {"max_depth": 2, "min_instances": 1}
    with make_synthetic_examples(spark, tmp_path, 200) as examples:
        resplit_examples = replace(examples, shares=TRAIN_VALIDATION_TEST)
        best_model = run_grid_search(
            examples, FEATURES, Grid.single("tree", params)
        ).fit_winner(resplit_examples)
        expected = classifiers.fit(resplit_examples, FEATURES, "tree", params)
    assert get_model_state(spark, best_model, tmp_path) == get_model_state(
        spark, expected, tmp_path
    )
