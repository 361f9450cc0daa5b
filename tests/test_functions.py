"""Test column expressions against hand-computed values and reference implementations."""

import json
import math
import random
import struct
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql.functions import col, concat, lit

from wreckoner.functions import json_values, scores, splits
from wreckoner.functions.features import duration
from wreckoner.sources.tables import create_small_dataframe


@pytest.fixture
def apply(spark):
    def evaluate_expression(expression, values, data_type="string"):
        df = create_small_dataframe(spark, zip(values), f"x {data_type}")
        return [row[0] for row in df.select(expression(col("x"))).collect()]

    return evaluate_expression


def test_json_object_or_null_accepts_only_a_single_complete_object(apply):
    valid = ["{}", ' {"a": [1]}\n', '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        "{",
        "[{}]",
        "1",
        "{}{}",
        "{},{}",
        "{}]",
        "{}}",
        '{},"a":1',
        "{'a':1}",
    ]
    actual = apply(
        lambda x: json_values.json_object_or_null(x).isNotNull(), valid + invalid
    )
    assert actual == [True] * len(valid) + [False] * len(invalid)


def test_duration_truncates_to_seconds_and_ignores_dst(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    minutes_by_interval = {
        (datetime(2024, 3, 10, 1, 30), datetime(2024, 3, 10, 3, 30)): 120.0,
        (datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 3, 0)): 30.0,
        (
            datetime(1969, 12, 31, 23, 59, 59, 900_000),
            datetime(1970, 1, 1, 0, 0, 0, 1),
        ): 1
        / 60,
        (datetime(2024, 1, 1, 0, 1), datetime(2024, 1, 1, 0, 0, 0, 999_999)): -1.0,
    }
    df = create_small_dataframe(
        spark, minutes_by_interval, "start_time timestamp_ntz, end_time timestamp_ntz"
    )
    assert [row[0] for row in df.select(duration()).collect()] == list(
        minutes_by_interval.values()
    )


def test_metrics_match_mllib(spark):
    rng = random.Random(3)
    pairs = [
        (rng.choice([0, 1, 1, 1, 2]), rng.choice([1, 1, 2, 3])) for _ in range(500)
    ]
    df = create_small_dataframe(spark, pairs, "label double, prediction double")
    actual = (
        df.agg(scores.confusion().alias("matrix"))
        .select(scores.summary_metrics("matrix"))
        .first()
    )
    assert actual.n_rows == 500
    for metric in ("accuracy", "f1"):
        expected = MulticlassClassificationEvaluator(metricName=metric).evaluate(df)
        assert actual[metric] == pytest.approx(expected)


def test_splits_have_expected_proportions_and_same_test_rows(spark):
    key = concat(lit("R-"), "id")
    by_split = spark.range(40_000).groupBy(
        splits.assign_split(key), splits.assign_split(key, splits.TRAIN_VALIDATION_TEST)
    )
    counts = {
        (two_way, three_way): n for two_way, three_way, n in by_split.count().collect()
    }
    expected = {
        ("train", "train"): 24_000,
        ("train", "validation"): 6000,
        ("test", "test"): 10_000,
    }
    assert counts == pytest.approx(expected, abs=400)
