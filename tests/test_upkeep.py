"""Synthetic-data tests for resumed searches, model reuse, retraining, drift and explanations."""

import math

import numpy as np
import pytest

from tests import made_up
from tests.comparing import assert_same_rows
from tests.made_up import NAN, NOON, make_message, make_report
from wreckoner.jobs import saved_models
from wreckoner.operators.learning.tuning import run_grid_search
from wreckoner.plans import grids
from wreckoner.sources.storage import write_table
from wreckoner.sources.tables import read_table

TREE_GRID = grids.Grid("tree", {"max_depth": (1, 3), "min_instances": (1, 40)})
SINGLE_TREE_GRID = grids.Grid("tree", {"max_depth": (3,), "min_instances": (1,)})


def raise_os_error(*_):
    raise OSError("made-up failure")


def make_trial(trial_id, run_id, feature_set, grid_index, testing_f1):
    trial_key = {"run_id": run_id, "feature_set": feature_set, "grid_index": grid_index}
    result = {"testing_f1": testing_f1, "finished_at": NOON}
    return {"trial_id": trial_id, "classifier": "tree", **trial_key, **result}


def test_decision_path_contributions_are_attributed_to_split_features(spark, tmp_path):
    first_tree = (0, 5.0, (1, 0.0, [0, 2, 0, 0], [0, 0, 2, 0]), [0, 4, 0, 0])
    input_dir = made_up.write_tables(
        tmp_path,
        accidents=[
            make_report("low"),
            make_report("high", start_lat=9.0),
            make_report("gap", start_lng=NAN),
        ],
        saved_models=[made_up.model(1, "location_only", classifier="forest")],
        tree_nodes=made_up.make_tree_nodes(first_tree)
        + made_up.make_tree_nodes([0, 1, 1, 0], tree_no=1),
    )
    assert_same_rows(
        saved_models.explain_forest_predictions(spark, input_dir).collect(),
        [
            ("low", 1, 3, 0.375, 0.75, [0.125, 0.25], "start_lng"),
            ("high", 1, 2, 0.625, 0.75, [0.125, 0.0], "start_lat"),
        ],
    )
