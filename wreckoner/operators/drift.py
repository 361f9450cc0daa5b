"""Drift detection between stored and incoming reports using the population stability index (PSI).

Both datasets are aggregated to counts per distinct value before the shuffle. Cumulative counts over
range partitions then give each value's exact decile, so no task holds all values of a feature.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    isnan,
    least,
    lit,
    ln,
    posexplode,
    try_divide,
    when,
)

from wreckoner.functions.features import has_valid_label
from wreckoner.operators.running import segment_by_range, with_preceding
from wreckoner.plans.feature_sets import ENCODED_COLUMNS, CONTINUOUS_FEATURES, Features
from wreckoner.sources.storage import checkpointed
from wreckoner.sources.tables import create_small_dataframe

N_QUANTILES = 10
MIN_BIN_FRACTION = 0.0001
DRIFT_THRESHOLD = 0.2

_UNKNOWN_CODE = -1
_DATASET_NAMES = ("accidents", "feed")


def compute_psi(
    baseline: DataFrame, incoming: DataFrame, features: Features
) -> DataFrame:
    """Return per-dataset non-missing and missing counts, ``psi`` and ``drifted`` for each feature.

    Continuous features are binned by the deciles of ``baseline`` and other features by value.
    Unseen categories share one bin. ``psi`` and ``drifted`` are null if either dataset has no
    values for the feature.
    """
    value = col("value")
    non_null_counts = {
        dataset: when(value.isNotNull(), col(dataset)).otherwise(0)
        for dataset in _DATASET_NAMES
    }
    ranked = with_preceding(
        segment_by_range(
            _count_feature_values(baseline, incoming, features), "index", "value"
        ),
        ["index"],
        ["value"],
        sums={"n_below": non_null_counts["accidents"]},
        totals={f"n_{dataset}": count for dataset, count in non_null_counts.items()},
    )
    # A value exceeds the k-th decile boundary iff at least k/10 of baseline values are below it.
    raw_decile = expr(f"{N_QUANTILES} * n_below div greatest(n_accidents, 1)")
    decile = least(raw_decile, lit(N_QUANTILES - 1))
    continuous_indices = [
        index for index, name in enumerate(features) if name in CONTINUOUS_FEATURES
    ]
    bin_id = when(
        col("index").isin(continuous_indices) & value.isNotNull(), decile
    ).otherwise(value)
    total_cols = [f"n_{dataset}" for dataset in _DATASET_NAMES]
    missing_cols = [f"n_missing_{dataset}" for dataset in _DATASET_NAMES]
    bin_counts = ranked.groupBy("index", *total_cols, bin_id.alias("bin")).agg(
        *(F.sum(dataset).alias(dataset) for dataset in _DATASET_NAMES)
    )

    is_missing = col("bin").isNull()
    p, q = (
        greatest(try_divide(dataset, f"n_{dataset}"), lit(MIN_BIN_FRACTION))
        for dataset in _DATASET_NAMES
    )
    psi_df = bin_counts.groupBy("index", *total_cols).agg(
        *(
            F.sum(when(is_missing, col(dataset))).alias(name)
            for dataset, name in zip(_DATASET_NAMES, missing_cols)
        ),
        F.sum(when(~is_missing & (least(*total_cols) > 0), (q - p) * ln(q / p))).alias(
            "psi"
        ),
    )
    return (
        create_small_dataframe(
            baseline.sparkSession, enumerate(features), "index int, feature string"
        )
        .join(psi_df, "index", "left")
        .fillna(0, [*total_cols, *missing_cols])
        .select(
            "feature",
            *total_cols,
            *missing_cols,
            "psi",
            (col("psi") > DRIFT_THRESHOLD).alias("drifted"),
        )
    )


def _count_feature_values(
    baseline: DataFrame, incoming: DataFrame, features: Features
) -> DataFrame:
    """Count each dataset's rows per feature ``index`` and ``value`` (null when missing)."""
    exploded_values = posexplode(array(*map(_normalize_feature_value, features))).alias(
        "index", "value"
    )
    baseline_values, incoming_values = (
        df.select(lit(dataset).alias("side"), exploded_values)
        for dataset, df in zip(_DATASET_NAMES, (baseline, incoming))
    )
    counts = (
        count_if(col("side") == dataset).alias(dataset) for dataset in _DATASET_NAMES
    )
    return checkpointed(
        baseline_values.unionByName(incoming_values)
        .groupBy("index", "value")
        .agg(*counts)
    )


def _normalize_feature_value(feature: str) -> Column:
    value = col(feature).cast("double")
    if feature == "label":
        return when(has_valid_label(), value)
    if feature in ENCODED_COLUMNS:
        has_raw_value = col(ENCODED_COLUMNS[feature]).isNotNull()
        return when(has_raw_value, coalesce(value, lit(_UNKNOWN_CODE)))
    return when(~isnan(value), value)
