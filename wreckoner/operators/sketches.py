"""Approximate data profiling. Each task emits one small sketch, regardless of input size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)

from wreckoner.functions.text import pieces
from wreckoner.plans.feature_sets import Features

N_BINS = 32

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# 2^14 registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# With this many counters, a word's count error is under 0.03% of the total word count. The
# threshold therefore keeps every word with a frequency of 0.5% or more, and none under 0.4%.
MAX_TRACKED_WORDS = 10_000
MIN_WORD_FREQUENCY = 0.0045


def approx_bin_edges(values: Column, n_bins: int = N_BINS) -> Column:
    """Aggregate ``values`` into the ``n_bins - 1`` edges of approximately equal-frequency bins."""
    quantiles = ", ".join(f"{i}D / {n_bins}" for i in range(1, n_bins))
    return percentile_approx(values, expr(f"array({quantiles})"), QUANTILE_ACCURACY)


def compute_feature_bins(
    df: DataFrame, features: Features, n_bins: int = N_BINS
) -> DataFrame:
    """Return equal-frequency bin edges, with one row per feature and edge."""
    feature_aggs = [
        struct(
            lit(name).alias("feature"),
            approx_bin_edges(col(name), n_bins).alias("cuts"),
        )
        for name in features
    ]
    return (
        df.agg(count("*").alias("n_rows"), array(*feature_aggs).alias("features"))
        .select("n_rows", inline("features"))
        .select("feature", "n_rows", posexplode("cuts").alias("index", "cut_value"))
        .select("feature", (col("index") + 1).alias("cut_no"), "n_rows", "cut_value")
    )


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""

    def approx_distinct_count(name: str) -> Column:
        # Hash the values first, because the HLL sketch ignores empty strings.
        hashed = when(col(name).isNotNull(), xxhash64(name))
        return hll_sketch_estimate(hll_sketch_agg(hashed, HLL_LG_CONFIG_K))

    column_aggs = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("n_filled"),
            approx_distinct_count(name).alias("n_distinct"),
        )
        for name in columns
    ]
    return df.agg(array(*column_aggs).alias("columns")).select(inline("columns"))


def find_frequent_words(reports_df: DataFrame) -> DataFrame:
    """Return description words with a frequency of about 0.5% or more within each severity."""
    top_k = lit(int(2 / MIN_WORD_FREQUENCY))  # More words than can meet the threshold.
    sketch = call_function("approx_top_k", col("word"), top_k, lit(MAX_TRACKED_WORDS))
    return (
        reports_df.select("severity", explode(pieces(col("description"))).alias("word"))
        .filter(col("word") != "")
        .groupBy("severity")
        .agg(sketch.alias("commonest"), count("*").alias("n_words"))
        .select(
            "severity", inline("commonest").alias("word", "n_occurrences"), "n_words"
        )
        .filter(col("n_occurrences") >= MIN_WORD_FREQUENCY * col("n_words"))
    )
