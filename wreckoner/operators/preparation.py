"""Derive model features from raw reports and count the rows dropped at each step."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, expr, inline, lit, struct

from wreckoner.functions.features import (
    duration,
    has_required_codes,
    is_complete,
    has_valid_label,
    label,
)
from wreckoner.functions.scores import label_counts
from wreckoner.operators.codes import (
    ConstantEncoder,
    CategoryEncoder,
    build_category_encoder,
    count_categories,
)
from wreckoner.plans.feature_sets import (
    ENCODED_COLUMNS,
    FEATURES_WITH_STATE,
    STANDARD_FEATURES,
    ZERO_FILLED_FEATURES,
    Features,
    FeatureSets,
)
from wreckoner.schema import REPORT_COLUMNS

# The report columns from which the label and features are derived.
FEATURE_SOURCE_COLUMNS = (
    "severity",
    "start_time",
    "end_time",
    *ENCODED_COLUMNS.values(),
    *(name for name in FEATURES_WITH_STATE if name in REPORT_COLUMNS),
)


def with_features(
    reports: DataFrame,
    encoder: CategoryEncoder | ConstantEncoder | None = None,
    row_id: str = "id",
) -> DataFrame:
    """Add ``label``, ``duration`` and category codes, and impute ``ZERO_FILLED_FEATURES`` with 0.

    No rows are dropped. If ``encoder`` is omitted, one is built from all of ``reports``.
    """
    encoder = encoder or build_category_encoder(count_categories(reports))
    encoded_df = encoder.encode(reports, row_id)
    return encoded_df.withColumns({"label": label(), "duration": duration()}).fillna(
        0.0, ZERO_FILLED_FEATURES
    )


def with_ordered_features(reports: DataFrame) -> DataFrame:
    """Like ``with_features`` with one less scan, for jobs that only check whether a code exists."""
    return with_features(reports, ConstantEncoder())


def clean_reports(features_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the id, label and features of reports that have both daytime and source codes."""
    return features_df.filter(has_required_codes()).select(
        "id", "label", *FEATURES_WITH_STATE, *extra_columns
    )


def usable(features_df: DataFrame, features: Features = STANDARD_FEATURES) -> DataFrame:
    """Filter to the reports that are valid for training or testing a model on ``features``."""
    return features_df.filter(
        has_valid_label() & has_required_codes() & is_complete(features)
    )


def count_remaining_by_step(
    features_df: DataFrame, features: Features = STANDARD_FEATURES
) -> DataFrame:
    """Return one row counting the reports that remain after each feature preparation step."""
    flags_df = features_df.select(
        has_required_codes().alias("coded"),
        is_complete(features).alias("complete"),
        has_valid_label().alias("rated"),
    )
    return flags_df.selectExpr(
        "count(*) AS n_reports",
        "count_if(coded) AS n_cleaned",
        "count_if(coded AND NOT complete) AS n_lost",
        "try_divide(count_if(coded AND NOT complete), count_if(coded)) AS lost_share",
        "count_if(coded AND complete AND rated IS NOT TRUE) AS n_unrated",
        "count_if(coded AND complete AND rated) AS n_usable",
    )


def compute_feature_set_coverage(
    features_df: DataFrame, feature_sets: FeatureSets
) -> DataFrame:
    """Compute the usable report count and label distribution of every feature set in one scan."""
    completeness_df = (
        features_df.filter(has_valid_label() & has_required_codes())
        .groupBy(
            "label", *(is_complete(fs).alias(name) for name, fs in feature_sets.items())
        )
        .agg(count("*").alias("n"))
    )
    coverage_structs = [
        struct(
            lit(name).alias("feature_set"),
            lit(len(features)).alias("n_features"),
            expr(f"coalesce(sum(if(`{name}`, n, 0)), 0)").alias("n_usable"),
            expr(f"coalesce(sum(if(`{name}`, 0, n)), 0)").alias("n_lost"),
            label_counts(f"if(`{name}`, n, 0)").alias("label_counts"),
        )
        for name, features in feature_sets.items()
    ]
    return completeness_df.agg(array(*coverage_structs).alias("sets")).select(
        inline("sets")
    )
