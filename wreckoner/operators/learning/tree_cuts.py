"""Compute the candidate split thresholds that MLlib's trees use for continuous features.

A grid search must use exactly these thresholds, or its trees would differ from those MLlib fits
with the same hyperparameters. Sampling only determines the thresholds; trees are grown on all rows.
"""

import numpy as np
from pyspark.sql import DataFrame

from wreckoner.functions.splits import SEED

MIN_SAMPLE_ROWS = 10_000


def find_continuous_thresholds(
    df: DataFrame, n_rows: int, n_bins: int
) -> dict[str, np.ndarray]:
    """Return thresholds for at most ``n_bins`` bins per column of the ``n_rows`` training rows."""
    if not df.columns:
        return {}
    fraction = min(1.0, max(n_bins**2, MIN_SAMPLE_ROWS) / n_rows)
    sample = (_sample_rows(df, fraction) if fraction < 1 else df).toArrow()
    return {
        name: _compute_thresholds(sample[name].to_numpy(), fraction * n_rows, n_bins)
        for name in df.columns
    }


def _sample_rows(df: DataFrame, fraction: float) -> DataFrame:
    """Sample the same rows as MLlib, using the JVM RDD API.

    DataFrame and Python RDD sampling would select different rows for the same seed.
    """
    spark = df.sparkSession
    seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(SEED).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def _compute_thresholds(
    sample: np.ndarray, n_expected: float, n_bins: int
) -> np.ndarray:
    """Return midpoints that divide a sample into approximately equal-frequency bins.

    If the sample has fewer than ``n_expected`` values, the shortfall is counted as zeros.
    """
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    n_zeros = n_expected - counts.sum()
    if n_zeros > np.finfo(float).eps * counts.sum() * 100:
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts * 1.0, zero_index, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    stride = target_count = n_expected / n_bins
    thresholds = []
    cumulative_counts = counts.cumsum().tolist()
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            thresholds.append(midpoint)
            target_count += stride
    return np.array(thresholds)
