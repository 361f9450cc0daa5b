"""Test jointly trained forests against separately fitted MLlib models."""

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import lit, spark_partition_id
from tests.test_tree_growth import FEATURES, make_synthetic_examples
from wreckoner.functions import scores
from wreckoner.operators.learning import classifiers, forest_draws, forest_growth
from wreckoner.operators.learning.tuning import run_grid_search
from wreckoner.plans.feature_sets import CONTINUOUS_FEATURES, STANDARD_FEATURES
from wreckoner.plans.grids import Grid
from wreckoner.sources.model_files import save_model

GRID = Grid(
    "forest", {"max_depth": (7,), "min_instances": (1, 4)}, training_scores=True
)


def fail(*_):
    raise AssertionError("a forest was fitted on its own")


def assert_equal_to_separate_fits(examples, features, monkeypatch, **estimator_params):
    train_df = classifiers.build_training_vectors(examples, features, "forest")
    expected = []
    for params in GRID.points:
        estimator = classifiers.build_estimator(
            examples, features, "forest", params
        ).setParams(**estimator_params)
        by_split = (
            estimator.fit(train_df)
            .transform(examples.vectors(features))
            .groupBy("split")
        )
        expected.append(dict(by_split.agg(scores.confusion()).collect()))
    monkeypatch.setattr(RandomForestClassifier, "fit", fail)
    actual = run_grid_search(examples, features, GRID).table.collect()
    assert [
        {"train": row.training_confusion, "test": row.confusion} for row in actual
    ] == expected


@pytest.mark.parametrize(
    "n_rows, features",
    [
        (14, FEATURES),
        (900, (*FEATURES, "state_id")),
        (900, ("state_id",)),
        (30_000, STANDARD_FEATURES),
    ],
)
def test_jointly_trained_forests_match_separate_fits(
    spark, tmp_path, monkeypatch, n_rows, features
):
    with make_synthetic_examples(spark, tmp_path, n_rows) as examples:
        assert_equal_to_separate_fits(examples, features, monkeypatch)


def test_forests_unchanged_by_row_and_node_batching(
    spark, tmp_path, monkeypatch, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "77"})
    monkeypatch.setattr(forest_growth, "ROWS_COUNTED_AT_ONCE", 200)
    monkeypatch.setattr(
        forest_growth, "CELLS_PER_PASS", forest_growth.CELLS_PER_PASS // 256
    )
    with make_synthetic_examples(spark, tmp_path, 2000) as examples:
        features = (*CONTINUOUS_FEATURES, "source_id", "state_id")
        assert_equal_to_separate_fits(examples, features, monkeypatch, maxMemoryInMB=1)


def test_bootstrap_samples_match_mllib(spark, tmp_path):
    # Each row has a unique label, so a root's label counts show how often its tree sampled each row.
    df = spark.range(30, numPartitions=3).filter("id div 10 != 1").toDF("label")
    train_df = df.withColumn("features", array_to_vector(lit([0.0])))
    forest = RandomForestClassifier(numTrees=4, maxDepth=0, seed=7).fit(train_df)
    roots = save_model(spark, forest, f"{tmp_path}/forest").orderBy("tree_no").collect()

    samples_df = forest_draws.draw_bootstrap_samples(df, 4, 7)
    counts = [[0] * 30 for _ in roots]
    for partition_id, slot in samples_df.select(spark_partition_id(), "slot").collect():
        counts[slot % 4][10 * partition_id + slot // 4] += 1
    assert counts == [root.impurity_stats for root in roots]
