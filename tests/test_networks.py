"""Compare perceptrons trained in shared data passes with individual MLlib fits."""

import tracemalloc

import numpy as np
import pytest
from pyspark import SparkContext

from tests import made_up
from wreckoner.operators.learning import classifiers, networks
from wreckoner.operators.learning.descent import minimize_lbfgs
from wreckoner.operators.learning.examples import Examples
from wreckoner.operators.learning.tuning import run_grid_search
from wreckoner.plans.grids import Grid
from wreckoner.sources.tables import read_table

FEATURES = ("start_lat", "temperature_f", "junction", "state_id")
GRID = Grid("perceptron", {"hidden_layers": ((5,), (4, 3))})


@pytest.fixture
def examples(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(classifiers, "PERCEPTRON_ITERATIONS", 6)
    input_dir = made_up.write_tables(
        tmp_path, accidents=made_up.make_learnable_reports(1500)
    )
    with Examples.of(read_table(spark, input_dir, "accidents")).cached() as cached:
        yield cached


def weights(examples):
    models = classifiers.fit_perceptrons(examples, FEATURES, GRID.points)
    return np.concatenate([model.weights.toArray() for model in models])


def test_shared_pass_weights_match_separate_fits(examples, monkeypatch, configure):
    expected = weights(examples)
    monkeypatch.setattr(classifiers, "FEWEST_ROWS_FOR_SHARED_PASSES", 0)
    monkeypatch.setattr(networks, "ROWS_PER_PACK", 2 * networks.ROWS_PER_BLOCK)
    shared_pass_weights = weights(examples)
    np.testing.assert_allclose(shared_pass_weights, expected, rtol=0, atol=1e-8)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "77"})
    assert np.array_equal(weights(examples), shared_pass_weights)


def test_grid_search_shares_passes_across_networks(examples, monkeypatch):
    expected = run_grid_search(examples, FEATURES, GRID).table.collect()
    original_measure = networks._measure
    networks_per_pass = []

    def spy_measure(packs, requests):
        networks_per_pass.append(len(requests))
        return original_measure(packs, requests)

    monkeypatch.setattr(classifiers, "FEWEST_ROWS_FOR_SHARED_PASSES", 0)
    monkeypatch.setattr(networks, "_measure", spy_measure)
    assert run_grid_search(examples, FEATURES, GRID).table.collect() == expected
    assert networks_per_pass[:7] == [2] * 7


def test_pass_uses_one_task_per_core_without_changing_weights(examples, monkeypatch):
    monkeypatch.setattr(classifiers, "FEWEST_ROWS_FOR_SHARED_PASSES", 0)
    expected = weights(examples)
    df_class = type(examples.rows)
    partition_counts = set()
    original_map_in_arrow = df_class.mapInArrow

    def spy_map_in_arrow(df, *args):
        if "pack" in df.columns:
            partition_counts.add(df.rdd.getNumPartitions())
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    assert np.array_equal(weights(examples), expected)
    assert partition_counts == {1}


def test_networks_reuse_scratch_buffers_without_changing_results():
    rng = np.random.default_rng(3)
    n_rows = networks.ROWS_PER_PACK
    buffers = networks._ScratchBuffers()
    batch = (
        rng.normal(size=(3, n_rows)),
        np.ones(n_rows),
        np.eye(4)[:, rng.integers(0, 4, n_rows)],
    )
    wide = networks._unflatten_weights([2, 40, 30, 4], rng.normal(size=1474))
    narrow = networks._unflatten_weights([2, 5, 3, 9, 4], rng.normal(size=109))
    expected = [
        networks._loss_and_gradient(net, *batch, networks._ScratchBuffers())
        for net in (narrow, wide)
    ]
    networks._loss_and_gradient(wide, *batch, buffers)
    tracemalloc.start()
    actual = [
        networks._loss_and_gradient(net, *batch, buffers) for net in (narrow, wide)
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert all(map(np.array_equal, actual, expected))
    assert peak_bytes < np.empty((30, n_rows)).nbytes


def test_lbfgs_converges_on_rosenbrock_function():
    optimizer = minimize_lbfgs(np.array([-1.2, 1.0]), 100)
    x, y = next(optimizer)
    with pytest.raises(StopIteration) as exc_info:
        while True:
            residual = y - x * x
            gradient = np.array([2 * (x - 1) - 400 * x * residual, 200 * residual])
            x, y = optimizer.send(((x - 1) ** 2 + 100 * residual**2, gradient))
    assert exc_info.value.value == pytest.approx([1, 1], abs=1e-6)
