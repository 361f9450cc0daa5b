"""Check exact (non-approximate) jobs against hand-computed results on small inputs."""

import pytest

from tests import made_up
from tests.comparing import assert_same_rows
from tests.made_up import NAN, NOON, make_report
from wreckoner.jobs import profiling, saved_models, trials
from wreckoner.operators import evaluation, skew

TRIAL_COLUMNS = (
    "trial_id",
    "run_id",
    "classifier",
    "feature_set",
    "grid_index",
    "testing_f1",
)
TRIALS = [
    (1, 1, "tree", "all", 5, 0.75),
    (2, 1, "tree", "all", 3, 0.75),
    (2, 1, "tree", "all", 3, 0.75),
    (3, 1, "tree", "all", 3, 0.75),
    (4, 1, "tree", "all", 0, NAN),
    (5, 1, "tree", "all", 1, 0.5),
    (6, 1, "tree", "no_road", 3, 0.5),
    (7, 1, "forest", "all", 0, 0.875),
    (8, 2, "tree", "all", 4, 0.25),
    (9, 2, "perceptron", "all", 0, None),
]
LABELS = [1, 1, 1, 2]
PREDICTED = {1: [1, 1, 2, 2], 2: [1, 0, 1, None], 3: [1, 1, 1, 1], 8: [1, 1, 1, 2]}
LISTING = [
    "RandomForestClassificationModel",
    "  Tree 0 (weight 1.0):",
    "If (feature 3 <= -1.5E-4)",
    "\tIf (feature 24 in {2.0,0.0})\r",
    "Predict: 1.0: ([0.0, 61.0, 7.0, 2.0])",
    "Else (feature 24 not in {2.0,0.0})",
    "",
    "Predict: 2.0",
    "Else (feature 3 > -1.5E-4)",
    "      Predict: 0.0",
    "Tree 1 (weight 1.0):",
    "Predict: 3.0",
]


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory):
    predictions = [
        {
            "trial_id": trial_id,
            "accident_id": f"R{n}",
            "split": "test",
            "label": y,
            "prediction": p,
        }
        for trial_id, predicted_labels in PREDICTED.items()
        for n, (y, p) in enumerate(zip(LABELS, predicted_labels))
    ]
    input_dir = made_up.write_tables(
        tmp_path_factory.mktemp("worked"),
        grid_trials=[dict(zip(TRIAL_COLUMNS, trial)) for trial in TRIALS],
        trial_predictions=predictions + predictions[:3],
        tree_listings=made_up.make_line_records(LISTING, listing_id=9),
        accidents=[
            make_report(
                "R0", start_lat=-0.1, distance_mi=0.0, city=" ", humidity_pct=NAN
            ),
            make_report("R1", start_lat=1.0, end_time=NOON, city="X"),
            make_report("R2", start_lat=1.2, distance_mi=4.0, state="XB"),
            make_report("R3", start_lat=1.4, severity=3, state="XB", junction=True),
        ],
        saved_models=[
            made_up.model(
                1, metadata='{"x":{"a":1,"a":2},"x":0,"paramMap":{"maxDepth":4}}'
            ),
            made_up.model(
                2, metadata='{"paramMap":7,"defaultParamMap":{"maxDepth":5}}'
            ),
            made_up.model(
                3,
                metadata='{"paramMap":{"maxDepth":null},"defaultParamMap":{"maxDepth":5}}',
            ),
        ],
    )

    def run_job(job, *columns, where="true"):
        return job(spark, input_dir).filter(where).select(*columns or ["*"]).collect()

    return run_job


def test_ties_are_broken_by_grid_index_then_trial_id(rows_of):
    actual = rows_of(trials.best_of_grid, "trial_id", "n_scored", "n_tied")
    assert sorted(actual) == [(2, 4, 3), (6, 1, 1), (7, 1, 1), (8, 1, 1)]
    flags = rows_of(trials.export_grid_results, "trial_id", "best_model")
    assert sorted(flags) == [(1, 0), (2, 1), (3, 0), (5, 0), (6, 1), (7, 1), (8, 1)]


def test_experiment_comparison_and_hyperparameter_stability(rows_of):
    columns = ("classifier", "experiment", "f1_rank", "f1_drop")
    assert sorted(
        rows_of(trials.experiment_comparison, *columns, where="run_id = 1")
    ) == [
        ("forest", "classifiers", 1, 0.0),
        ("tree", "classifiers", 2, 0.0),
        ("tree", "omit_group", 1, 0.25),
    ]
    assert sorted(
        rows_of(trials.hyperparameter_stability, where="classifier = 'tree'")
    ) == [
        ("tree", "all", 3, 1, 0.5, 1, 0.75),
        ("tree", "all", 4, 1, 0.5, 1, 0.25),
        ("tree", "no_road", 3, 1, 1.0, 1, 0.5),
    ]


def test_unfinished_grid_points(rows_of):
    predicate = (
        "run_id = 1 AND classifier = 'tree' AND feature_set = 'all' AND grid_index < 7"
    )
    columns = ("grid_index", "max_depth", "min_instances", "n_failed")
    actual = rows_of(trials.unfinished_grid_points, *columns, where=predicate)
    assert sorted(actual) == [(0, 6, 1, 1), (2, 6, 3, 0), (4, 6, 5, 0), (6, 7, 1, 0)]


def test_single_trial_metrics(rows_of):
    f1 = (3 * 0.8 + 2 / 3) / 4
    scores = rows_of(trials.prediction_scores, where="trial_id = 1")
    assert_same_rows(scores, [(1, "test", 4, 0.75, f1, 0.75, 0.75 * 6 / 7)])
    cells = rows_of(trials.confusion_matrix, where="trial_id = 1 AND n_rows > 0")
    expected_cells = [(1, 1, 2, 2 / 3), (1, 2, 1, 1 / 3), (2, 2, 1, 1.0)]
    assert_same_rows([row[2:] for row in cells], expected_cells)
    class_scores = rows_of(trials.class_scores, where="trial_id = 1 AND n_actual > 0")
    assert_same_rows(
        class_scores,
        [(1, 1, 3, 2, 2, 1.0, 2 / 3, 0.8), (1, 2, 1, 2, 1, 0.5, 1.0, 2 / 3)],
    )
    region_scores = rows_of(
        trials.scores_by_region, "state", "n_rows", "n_too_low", "n_too_high"
    )
    assert sorted(region_scores) == [("XA", 8, 1, 0), ("XB", 7, 1, 1)]


@pytest.mark.parametrize("trials_per_block, broadcast_rows", [(64, 100), (1, -1)])
def test_classifier_agreement(rows_of, monkeypatch, trials_per_block, broadcast_rows):
    monkeypatch.setattr(evaluation, "TRIALS_PER_BLOCK", trials_per_block)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    assert sorted(rows_of(trials.classifier_agreement)) == [
        (1, 2, 1, 3, 1, 1, 1, 1),
        (1, 3, 1, 4, 2, 2, 1, 1),
        (2, 3, 1, 3, 2, 2, 0, 1),
    ]


def test_profiling_jobs(rows_of):
    assert sorted(rows_of(profiling.severity_histogram)) == [(2, 3, 0.75), (3, 1, 0.25)]
    missing_stats = rows_of(
        profiling.missing_value_profile, where="column_name IN ('city', 'humidity_pct')"
    )
    assert sorted(missing_stats) == [
        ("A", "city", 4, 2, 0, 1, 0.75),
        ("A", "humidity_pct", 4, 0, 1, 0, 0.25),
    ]
    z_score = 0.25 / (0.25 * 0.75 / 2) ** 0.5
    assert_same_rows(
        rows_of(profiling.regional_severity_bias),
        [
            ("A", "XA", 2, 0.0, 0.25, 0.0, -z_score),
            ("A", "XB", 2, 0.5, 0.25, 2.0, z_score),
        ],
    )
    assert_same_rows(
        rows_of(profiling.severity_map),
        [(-1, 2, 1, [0, 1, 0, 0], 2, 1.0), (2, 2, 3, [0, 2, 1, 0], 2, 2 / 3)],
    )
    assert_same_rows(
        rows_of(profiling.duration_distance_profile, where="severity = 2"),
        [("A", 2, 3, 2 / 3, 1 / 3, 1 / 3, 30.0, 1.0, 20.0)],
    )
    assert sorted(
        rows_of(profiling.severity_by_condition, where="factor = 'junction'")
    ) == [
        ("junction", "false", 3, 2.0, 0.0, 0.0),
        ("junction", "true", 1, 3.0, 1.0, 4.0),
    ]


def test_best_split_per_feature(rows_of):
    predicate = "feature IN ('start_lat', 'distance_mi', 'bump')"
    assert_same_rows(
        rows_of(profiling.best_split_per_feature, where=predicate),
        [
            ("start_lat", 3, 1.3, 4 / 9, 2, 1),
            ("distance_mi", 2, 2.5, 1 / 9, 2, 1),
            ("bump", 1, None, None, None, None),
        ],
    )


def test_parses_tree_listing_regardless_of_indentation(rows_of):
    assert sorted(row[1:] for row in rows_of(saved_models.parse_tree_listings)) == [
        (0, 0, None, "root", 0, 3, -0.00015, None, None, None),
        (0, 1, 0, "left", 1, 24, None, [2, 0], None, None),
        (0, 2, 1, "left", 2, None, None, None, 1, [0, 61, 7, 2]),
        (0, 3, 1, "right", 2, None, None, None, 2, None),
        (0, 4, 0, "right", 1, None, None, None, 0, None),
        (1, 0, None, "root", 0, None, None, None, 3, None),
    ]


def test_metadata_with_duplicate_keys_and_invalid_types(rows_of):
    actual = rows_of(
        saved_models.saved_model_catalog, "model_id", "readable", "max_depth"
    )
    assert sorted(actual) == [(1, True, 4), (2, True, 5), (3, True, None)]
