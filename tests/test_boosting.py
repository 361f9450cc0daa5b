"""Test that boosted trees match single-machine references and do not depend on sharding."""

import os
from dataclasses import replace
from threading import Barrier

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, length

from tests import made_up
from tests.comparing import (
    compute_weighted_f1,
    build_confusion_matrix,
    load_usable_rows,
)
from wreckoner.operators.learning import boosted_model, boosting
from wreckoner.operators.learning.examples import Examples
from wreckoner.plans.feature_sets import STANDARD_FEATURES
from wreckoner.sources.storage import get_shared_root

FEATURES = ("start_lat", "temperature_f", "junction", "state_id")


def make_grid_point(depth=3, rounds=4, rate=0.3):
    return {"max_depth": depth, "boosting_rounds": rounds, "learning_rate": rate}


@pytest.fixture(scope="module")
def examples(spark, tmp_path_factory):
    reports = made_up.make_learnable_reports(1500)
    input_dir = made_up.write_tables(
        tmp_path_factory.mktemp("learnable"), accidents=reports
    )
    return Examples.of(spark.read.parquet(f"{input_dir}/accidents.parquet"))


def fit_and_predict(examples, feature_sets, grid_points):
    """Return each feature set's usable rows, sorted by id, with predictions for every grid point."""
    return {
        name: examples.usable(feature_sets[name])
        .withColumn("predictions", models.predictions(grid_points))
        .orderBy("id")
        .toArrow()
        .to_pandas()
        for name, models in boosting.fit_boosted(
            examples, feature_sets, grid_points
        ).items()
    }


def reference_boosting(values, labels, is_training, depth, rounds, rate):
    """Predict labels with exact greedy boosting (no histograms), representing nodes as row masks."""
    margins = np.zeros((len(labels), 4))
    for _ in range(rounds):
        probs = np.exp(margins) / np.exp(margins).sum(axis=1, keepdims=True)
        residuals = (np.eye(4)[labels] - probs) * is_training[:, None]
        hessians = 2 * probs * (1 - probs) * is_training[:, None]
        nodes = [np.ones(len(labels), dtype=bool)]
        for _ in range(depth):
            nodes = [
                child
                for node in nodes
                for child in find_best_split(node, values, residuals, hessians)
            ]
        for node in nodes:
            margins[node] += rate * residuals[node].sum(0) / (hessians[node].sum(0) + 1)
    return margins.argmax(axis=1)


def find_best_split(node, values, residuals, hessians):
    def node_weight(mask):
        return hessians[mask].sum() / 4

    def score_split(children):
        return sum(
            np.square(residuals[mask].sum(0)).sum() / (node_weight(mask) + 1)
            for mask in children
        )

    candidates = (
        [node & (x <= cut), node & (x > cut)] for x in values.T for cut in np.unique(x)
    )
    return max(
        [
            [node],
            *(
                children
                for children in candidates
                if min(map(node_weight, children)) >= 1
            ),
        ],
        key=score_split,
    )


def test_predictions_match_exact_greedy_reference(spark, tmp_path):
    reports = made_up.make_learnable_reports(900)
    for report in reports:
        report.update(
            start_lat=report["start_lat"] // 2, start_lng=report["start_lng"] // 5
        )
    input_dir = made_up.write_tables(tmp_path, accidents=reports)
    features = ("start_lat", "start_lng", "junction")
    discretized = Examples.of(spark.read.parquet(f"{input_dir}/accidents.parquet"))
    rows = fit_and_predict(discretized, {"coarse": features}, [make_grid_point(2, 6)])[
        "coarse"
    ]
    values = rows[list(features)].to_numpy(float)
    is_training = (rows.split == "train").to_numpy()
    expected = reference_boosting(values, rows.label.to_numpy(), is_training, 2, 6, 0.3)
    assert len(set(expected)) > 2
    assert np.stack(rows.predictions)[:, 0].tolist() == expected.tolist()


def boost_overlapping(values, cuts, labels, is_training, depth, rounds, rate):
    """Run the library's training passes on a single shard, without Spark."""
    model = boosted_model.BoostedModel(boosted_model.Bins(cuts, []), depth, rate)
    binned = model.bins.of(values)
    margins = np.zeros((4, len(labels)), np.float32)
    train_data = binned.compress(is_training, axis=1), labels[is_training]
    for pass_no in range(rounds + depth):
        model.growing += [boosted_model.Tree(depth, model.bins)] * (pass_no < rounds)
        histograms, leaf_sums = boosted_model.compute_partial_sums(
            model, *train_data, margins[:, is_training]
        )
        completed_trees = model.grown
        model.advance(boosted_model.find_best_splits(model.bins, histograms), leaf_sums)
        margins = boosted_model.add_tree_margins(margins, completed_trees, binned)
    return boosted_model.margins_to_probabilities(margins).T


def boost_one_tree_after_another(
    values, cuts, labels, is_training, depth, rounds, rate
):
    """Run standard sequential boosting, fully growing each tree on the current gradients."""
    bin_indices = np.column_stack(
        list(map(np.searchsorted, cuts, values.T))
    ) + 32 * np.arange(len(cuts))
    margins = np.zeros((len(labels), 4))

    def score_node(sums):
        return np.square(sums[:4]).sum(axis=0) / (sums[4] + 1)

    def grow_subtree(rows, remaining_depth):
        train_rows = rows[is_training[rows]]
        if remaining_depth:
            keys = bin_indices[train_rows].T.ravel()
            channels = [*residuals[train_rows].T, hessians[train_rows].mean(axis=1)]
            sums = [
                np.bincount(keys, np.tile(c, len(cuts)), 32 * len(cuts))
                for c in channels
            ]
            left = np.reshape(sums, (5, -1, 32)).cumsum(axis=2)
            right = left[..., -1:] - left
            gains = score_node(left) + score_node(right) - score_node(left + right)
            gains[np.minimum(left[4], right[4]) < 1] = 0
            if gains.max() > 1e-6:
                goes_left = bin_indices[rows, gains.argmax() // 32] <= gains.argmax()
                grow_subtree(rows[goes_left], remaining_depth - 1)
                grow_subtree(rows[~goes_left], remaining_depth - 1)
                return
        margins[rows] += (
            rate * residuals[train_rows].sum(0) / (hessians[train_rows].sum(0) + 1)
        )

    for _ in range(rounds):
        probs = boosted_model.margins_to_probabilities(margins.T).T
        residuals, hessians = np.eye(4)[labels] - probs, 2 * probs * (1 - probs)
        grow_subtree(np.arange(len(labels)), depth)
    return boosted_model.margins_to_probabilities(margins.T).T


@pytest.mark.parametrize("settings", [(5, 20, 0.2), (9, 40, 0.3)])
def test_overlapping_rounds_match_sequential_boosting_metrics(data_dir, settings):
    rows = load_usable_rows(data_dir, STANDARD_FEATURES)
    values = rows[list(STANDARD_FEATURES)].to_numpy(float)
    labels = rows.label.to_numpy()
    cuts = [
        np.unique(np.quantile(x, np.arange(1, 32) / 32, method="lower"))
        for x in values.T
    ]
    row_indices = np.arange(len(labels))
    folds = row_indices % 4

    def cross_validate(boost_fn):
        probs_by_fold = [
            boost_fn(values, cuts, labels, folds != fold, *settings)
            for fold in range(4)
        ]
        probs = np.array(probs_by_fold)[folds, row_indices]
        return -np.log(probs[row_indices, labels]).mean(), compute_weighted_f1(
            build_confusion_matrix(labels, probs.argmax(1))
        )

    loss, f1 = cross_validate(boost_overlapping)
    sequential_loss, sequential_f1 = cross_validate(boost_one_tree_after_another)
    assert loss == pytest.approx(sequential_loss, rel=0.03)
    assert f1 == pytest.approx(sequential_f1, abs=0.01)


def test_sharded_training_matches_unsharded_probabilities(examples):
    discretized_df = examples.rows.withColumn(
        "start_lat", floor("start_lat").cast("double")
    )
    discretized = replace(examples, rows=discretized_df)
    features = ("start_lat", "junction")
    params = make_grid_point(rounds=9)
    models = boosting.fit_boosted(discretized, {"coarse": features}, [params])["coarse"]
    rows = (
        discretized.usable(features)
        .withColumn("chances", models.probability(params))
        .toArrow()
    )
    values = np.column_stack([rows[name] for name in features])
    cuts = list(map(np.unique, values.T))
    is_training = rows["split"].to_numpy() == "train"
    labels = rows["label"].to_numpy()
    expected = boost_overlapping(values, cuts, labels, is_training, *params.values())
    np.testing.assert_allclose(rows["chances"].to_pylist(), expected, atol=1e-6)


@pytest.fixture(scope="module")
def alone(examples):
    return fit_and_predict(examples, {"all": FEATURES}, [make_grid_point()])["all"]


def test_learns_unordered_feature_with_more_than_32_categories(alone):
    test_rows = alone[alone.split == "test"]
    assert np.mean(np.stack(test_rows.predictions)[:, 0] == test_rows.label) > 0.92


def test_predictions_unchanged_by_joint_training_sharding_and_truncation(
    examples, alone, monkeypatch
):
    monkeypatch.setattr(boosting, "MOST_ROWS_PER_SHARD", 250)
    monkeypatch.setattr(boosting, "ROWS_AT_ONCE", 100)
    monkeypatch.setattr(boosting, "PARTIALS_PER_SUM", 2)
    monkeypatch.setattr(boosting, "PASSES_PER_REWRITE", 2)
    files_before = set(
        os.listdir(get_shared_root(examples.spark).removeprefix("file:"))
    )
    feature_sets = {"state": ("state_id",), "all": FEATURES}
    actual = fit_and_predict(
        examples,
        feature_sets,
        [make_grid_point(1, 6, 0.1), make_grid_point(), make_grid_point(rounds=6)],
    )["all"]
    assert np.array_equal(
        np.stack(actual.predictions)[:, 1], np.stack(alone.predictions)[:, 0]
    )
    assert (
        set(os.listdir(get_shared_root(examples.spark).removeprefix("file:")))
        == files_before
    )


def test_predictions_unchanged_when_models_train_in_separate_batches(
    examples, alone, monkeypatch
):
    monkeypatch.setattr(boosting, "MOST_MARGINS_PER_TASK", 1)
    monkeypatch.setattr(boosting, "FEWEST_ROWS_PER_SHARD", 1)
    actual = fit_and_predict(
        examples, {"state": ("state_id",), "all": FEATURES}, [make_grid_point()]
    )["all"]
    assert np.array_equal(np.stack(actual.predictions), np.stack(alone.predictions))


def test_predictions_unchanged_when_two_batches_train_concurrently(
    examples, alone, monkeypatch
):
    original_train = boosting._train
    start_barrier = Barrier(2, timeout=60)

    def wait_and_train(*args):
        start_barrier.wait()
        original_train(*args)

    monkeypatch.setattr(boosting, "_train", wait_and_train)
    monkeypatch.setattr(boosting, "_divide", lambda *sizes: (2, 2))
    grid_points = [
        make_grid_point(depth, rate=rate)
        for depth in (3, 2, 1, 4)
        for rate in (0.3, 0.1)
    ]
    actual = fit_and_predict(
        examples, {"state": ("state_id",), "all": FEATURES}, grid_points
    )["all"]
    assert np.array_equal(
        np.stack(actual.predictions)[:, 0], np.stack(alone.predictions)[:, 0]
    )


def test_scheduler_batches_small_feature_sets_and_balances_model_groups():
    row_counts = {0: 2_000, 1: 450_000, 2: 9_000, 3: 30_000}
    models = [
        (set_no, boosted_model.BoostedModel(None, depth, rate))
        for set_no in row_counts
        for depth in range(6, 10)
        for rate in (0.1, 0.2, 0.3)
    ]
    (batch,) = boosting._schedule_model_batches(
        models, row_counts, n_shards=2, n_teams=3, at_once=1
    )
    assert sorted(map(id, batch)) == sorted(map(id, models))
    (batch,) = boosting._schedule_model_batches(
        models, row_counts, n_shards=2, n_teams=6, at_once=1
    )
    costs = [row_counts[set_no] * model.max_depth for set_no, model in batch]
    assert len({sum(costs[group::6]) for group in range(6)}) == 1
    assert (
        boosting._schedule_model_batches([], {}, n_shards=2, n_teams=1, at_once=1) == []
    )


def test_histogram_encoding_is_lossless_and_halves_size():
    histograms = np.random.default_rng(3).integers(-(2**20), 2**20, (4, 5000)) / 2**16
    histograms[:, ::500] += 2**30
    histograms[:, 7] = 0
    encoded = boosting._encode_sparse_sums(histograms, np.ones(8))
    assert sum(array.nbytes for array in encoded.values()) < 0.55 * histograms.nbytes
    duplicated_partials = pa.table(
        {name: [array.tobytes()] * 2 for name, array in encoded.items()}
    )
    assert np.array_equal(
        boosting._merge_partial_sums(duplicated_partials)[0], 2 * histograms
    )


def test_training_deduplicates_rows_by_bins_and_label(examples, monkeypatch):
    original_train, row_counts = boosting._train, []

    def count_rows_and_train(models, shards_df, *args):
        row_counts.append(shards_df.agg(F.sum(length("labels"))).first()[0])
        original_train(models, shards_df, *args)

    monkeypatch.setattr(boosting, "_train", count_rows_and_train)
    rows = fit_and_predict(examples, {"flag": ("junction",)}, [make_grid_point(1, 2)])[
        "flag"
    ]
    train_rows = rows[rows.split == "train"]
    assert row_counts == [len(train_rows.groupby(["junction", "label"]))]
    for _, group in train_rows.groupby("junction"):
        assert set(np.stack(group.predictions)[:, 0]) == set(group.label.mode())


def test_histograms_match_row_sums_for_common_and_rare_bins():
    rng = np.random.default_rng(7)
    values = np.column_stack([rng.integers(0, 9, (500, 2)), rng.random(500) < 0.1])
    labels = np.where(values[:, 2], 3, rng.integers(0, 3, 500))
    sample_weights = rng.integers(1, 4, 500)
    bins = boosted_model.Bins([np.arange(8)] * 2 + [[0]], [])
    model = boosted_model.BoostedModel(
        bins, 1, 0.1, growing=[boosted_model.Tree(1, bins)]
    )
    sums, _ = boosted_model.compute_partial_sums(
        model, bins.of(values), labels, np.zeros((4, 500)), sample_weights
    )
    feature, _, residuals, weights, _ = boosted_model.find_best_splits(bins, sums)
    weighted_child_masks = np.eye(2)[values[:, 2]] * sample_weights[:, None]
    assert feature.tolist() == [2]
    assert np.array_equal(
        residuals[0], (np.eye(4)[labels] - 0.25).T @ weighted_child_masks
    )
    assert np.array_equal(weights[0], 0.375 * weighted_child_masks.sum(axis=0))


@pytest.mark.parametrize(
    "n_rows, n_models, expected",
    [
        (4_500_000, 12, (24, 1)),
        (450_000, 120, (2, 6)),
        (450_000, 1, (12, 1)),
        (9, 1, (2, 1)),
    ],
)
def test_partitioning_uses_twelve_cores_with_few_shards(n_rows, n_models, expected):
    assert boosting._divide(n_rows, n_models, 12) == expected


def test_finds_optimal_categorical_split_for_binary_labels():
    rng = np.random.default_rng(6)
    codes = rng.integers(0, 7, 3000)
    labels = (rng.random(3000) < rng.random(7)[codes]).astype(np.uint8)
    bins = boosted_model.Bins([np.arange(6)], [0])
    model = boosted_model.BoostedModel(
        bins, 1, 0.1, growing=[boosted_model.Tree(1, bins)]
    )
    binned = bins.of(codes[:, None])
    histograms, _ = boosted_model.compute_partial_sums(
        model, binned, labels, np.zeros((4, 3000))
    )
    goes_right = (
        np.unpackbits(boosted_model.find_best_splits(bins, histograms)[1])[codes] == 1
    )

    def compute_impurity(right_mask):
        return sum(
            labels[mask].var() * mask.sum() for mask in (right_mask, ~right_mask)
        )

    min_impurity = min(
        compute_impurity((subset >> codes) & 1 == 1) for subset in range(1, 2**7 - 1)
    )
    assert compute_impurity(goes_right) == pytest.approx(min_impurity)


def test_rejects_trees_too_deep_to_broadcast(examples):
    with pytest.raises(ValueError, match="deep"):
        boosting.fit_boosted(examples, {"all": FEATURES}, [make_grid_point(depth=30)])
