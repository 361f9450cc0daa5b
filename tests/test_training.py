"""Tests for model tuning, comparison and inspection: exact counts and test scores vs. baseline."""

import json
import re
from collections import Counter
from dataclasses import replace
from itertools import product
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests import made_up
from tests.comparing import (
    compute_accuracy,
    compute_baseline_f1,
    compute_weighted_f1,
    load_usable_rows,
)
from wreckoner.functions import scores
from wreckoner.jobs import preparing
from wreckoner.operators.learning.classifiers import (
    build_estimator,
    build_training_vectors,
)
from wreckoner.operators.learning.examples import Examples
from wreckoner.operators.learning.tuning import run_grid_search
from wreckoner.plans import grids
from wreckoner.plans.feature_sets import COORDINATES, STANDARD_FEATURES
from wreckoner.plans.grids import Grid
from wreckoner.sources.tables import read_table

slow = pytest.mark.slow
LAYERS = [[10], [20], [30], *map(list, product((10, 20, 30), repeat=2))]


@pytest.fixture(scope="module")
def usable(spark, data_dir):
    """Return a function that loads a feature set's usable reports with their split assignments."""
    splits_df = (
        Examples.of(read_table(spark, data_dir, "accidents"))
        .usable(())
        .select("id", "split")
    )
    split_by_id = pd.Series(dict(splits_df.collect()))
    return lambda features=STANDARD_FEATURES: load_usable_rows(
        data_dir, features
    ).assign(split=split_by_id)


def label_counts(pdf, split) -> list[int]:
    return np.bincount(pdf.label[pdf.split == split], minlength=4).tolist()


def assert_valid_scores(row, usable_pdf, margin=-1.0):
    assert row.n_rows == len(usable_pdf)
    assert np.reshape(row.confusion, (4, 4)).sum(axis=1).tolist() == label_counts(
        usable_pdf, "test"
    )
    assert row.testing_f1 == pytest.approx(compute_weighted_f1(row.confusion))
    assert row.testing_accuracy == pytest.approx(compute_accuracy(row.confusion))
    assert row.testing_f1 >= compute_baseline_f1(row.confusion) + margin


def test_split_ratio_holds_within_each_group(spark, data_dir, usable):
    usable_pdf = usable()
    actual = preparing.train_test_split(spark, data_dir).collect()
    assert sorted(actual) == list(usable_pdf[["label", "split"]].itertuples(name=None))
    for group in (
        usable_pdf.label,
        usable_pdf.source,
        usable_pdf.state,
        usable_pdf.start_time.dt.year,
    ):
        for _, splits in usable_pdf.split.groupby(group):
            assert (
                abs(sum(splits == "test") - len(splits) / 4) <= 2 * len(splits) ** 0.5
            )


def test_expensive_grids_cover_full_parameter_ranges():
    assert list(grids.WIDE_FOREST_GRID.axes.values()) == [range(2, 10), range(1, 15)]
    assert list(map(list, grids.PERCEPTRON_GRID.axes["hidden_layers"])) == LAYERS
    assert list(grids.BOOSTED_GRID.axes.values()) == [
        range(6, 10),
        (40, 60, 80),
        (0.1, 0.2, 0.3),
    ]


def assert_tuning_results(results_df, usable_pdf, axes, margin):
    actual = sorted(results_df.collect())
    points = [(index, *params) for index, params in enumerate(product(*axes))]
    assert [row[: len(axes) + 1] for row in actual] == points
    best = max(actual, key=lambda row: row.testing_f1)
    assert [row for row in actual if row.best_model] == [best]
    for row in actual:
        assert_valid_scores(row, usable_pdf, margin if row is best else -1)
        if "training_confusion" in row:
            train_matrix = np.reshape(row.training_confusion, (4, 4))
            assert train_matrix.sum(axis=1).tolist() == label_counts(
                usable_pdf, "train"
            )
            assert row.training_f1 == pytest.approx(compute_weighted_f1(train_matrix))


@pytest.mark.parametrize("kind", ["tree", "forest"])
def test_truncated_deep_model_matches_shallow_fit(spark, tiny_dir, kind):
    grid = Grid(
        kind, {"max_depth": (0, 2, 5, 8), "min_instances": (2,)}, training_scores=True
    )
    features = ("start_lat", "start_lng", "duration", "state_id", "source_id")
    with Examples.of(read_table(spark, tiny_dir, "accidents")).cached() as examples:
        train_df = build_training_vectors(examples, features, kind)
        for params, row in zip(
            grid.points, run_grid_search(examples, features, grid).table.collect()
        ):
            model = build_estimator(examples, features, kind, params).fit(train_df)
            (matrix,) = model.transform(train_df).agg(scores.confusion()).first()
            assert row.training_confusion == matrix


def test_grid_search_is_reproducible_after_cache_eviction(spark, tiny_dir):
    grid = Grid.single("forest", {"max_depth": 5, "min_instances": 1})
    with Examples.of(read_table(spark, tiny_dir, "accidents")).cached() as examples:
        expected = run_grid_search(examples, COORDINATES, grid).table.collect()
        spark.catalog.clearCache()
        assert run_grid_search(examples, COORDINATES, grid).table.collect() == expected


def test_high_cardinality_source_does_not_add_bins_to_continuous_features(
    spark, tmp_path
):
    reports = made_up.make_learnable_reports(3000)
    for index, report in enumerate(reports):
        lat_band_parity = int(report["start_lat"] * 3) % 2
        report.update(source=f"P{max(index - 2800, 0)}", severity=2 + lat_band_parity)
    input_dir = made_up.write_tables(tmp_path, accidents=reports)
    examples = Examples.of(read_table(spark, input_dir, "accidents"))
    features = ("start_lat", "source_id")
    params = {"max_depth": 20, "min_instances": 1}
    binned_df = build_training_vectors(examples, features, "tree")
    model = build_estimator(examples, features, "tree", params).fit(binned_df)
    assert 10 < len(set(re.findall(r"feature 0 <= (\S+)\)", model.toDebugString))) <= 31

    def count_rows_per_leaf(df):
        return Counter(model.setLeafCol("leaf").transform(df).select("leaf").collect())

    unbinned_df = examples.vectors(features).where("split = 'train'")
    assert count_rows_per_leaf(unbinned_df) == count_rows_per_leaf(binned_df)
