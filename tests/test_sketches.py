"""Tests that approximate profiles stay within their documented error bounds."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

from tests import made_up
from tests.comparing import load_usable_rows
from wreckoner.jobs import profiling
from wreckoner.operators import sketches
from wreckoner.plans.feature_sets import STANDARD_FEATURES


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_bin_edges_are_observed_values_within_quantile_tolerance(spark, folder):
    usable_pdf = load_usable_rows(folder, STANDARD_FEATURES)
    edges = profiling.approx_feature_bins(spark, folder).collect()
    assert len(edges) == 11 * 31
    for edge in edges:
        values = usable_pdf[edge.feature].to_numpy()
        quantile = edge.cut_no / 32
        assert edge.n_rows == len(usable_pdf) and edge.cut_value in values
        assert (
            np.sum(values < edge.cut_value) <= (quantile + 0.001) * len(usable_pdf) + 1
        )
        assert (
            np.sum(values <= edge.cut_value) >= (quantile - 0.001) * len(usable_pdf) - 1
        )


def test_returns_no_bins_without_usable_reports(spark, tmp_path):
    input_dir = made_up.write_tables(
        tmp_path, accidents=[made_up.make_report("R", severity=0)]
    )
    assert profiling.approx_feature_bins(spark, input_dir).isEmpty()


def test_distinct_counts_are_within_five_percent(spark, folder):
    reports_pdf = pd.read_parquet(f"{folder}/accidents.parquet")
    actual = profiling.approx_category_counts(spark, folder).collect()
    assert len(actual) == 17
    for column, n_non_null, n_distinct in actual:
        assert n_non_null == reports_pdf[column].count()
        assert n_distinct == pytest.approx(reports_pdf[column].nunique(), rel=0.05)


def assert_frequent_words(actual, reports_pdf: pd.DataFrame):
    for severity, texts in (
        reports_pdf.dropna(subset="description").groupby("severity").description
    ):
        counts = Counter(re.findall(r"[^ \t\n\v\f\r]+", " ".join(texts).lower()))
        total = counts.total()
        rows_by_word = {row.word: row for row in actual if row.severity == severity}
        assert {
            word for word, n in counts.items() if n >= 0.005 * total
        } <= rows_by_word.keys()
        for word, row in rows_by_word.items():
            assert counts[word] >= 0.004 * total and row.n_words == total
            assert abs(row.n_occurrences - counts[word]) <= 0.001 * total


def test_finds_frequent_words(spark, folder):
    actual = profiling.approx_frequent_words(spark, folder).collect()
    assert_frequent_words(actual, pd.read_parquet(f"{folder}/accidents.parquet"))


def test_finds_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    text = expr("concat('rare', id, ' often', id % 64, ' seldom', id % 90)")
    reports_df = spark.range(120_000, numPartitions=3).select(
        lit(2).alias("severity"), text.alias("description")
    )
    assert_frequent_words(
        sketches.find_frequent_words(reports_df).collect(),
        reports_df.toArrow().to_pandas(),
    )
