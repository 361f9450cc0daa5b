"""Column expressions for deriving and validating accident report features."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, try_subtract

from wreckoner.plans.feature_sets import ENCODED_COLUMNS, ZERO_FILLED_FEATURES, Features
from wreckoner.schema import N_LABELS, ROAD_FLAGS

_NEVER_NAN = {"label", "duration", *ZERO_FILLED_FEATURES, *ROAD_FLAGS, *ENCODED_COLUMNS}


def duration() -> Column:
    """Return the minutes from ``start_time`` to ``end_time``, both truncated to whole seconds."""
    return (_wall_clock_seconds("end_time") - _wall_clock_seconds("start_time")) / 60


def label() -> Column:
    """Convert ``severity`` to the zero-based label that classifiers require."""
    return try_subtract("severity", lit(1))


def has_valid_label() -> Column:
    """Check that ``label`` corresponds to one of the four severity levels."""
    return col("label").between(0, N_LABELS - 1)


def has_required_codes() -> Column:
    """Check that ``daytime_id`` and ``source_id``, which every model requires, are not null."""
    return col("daytime_id").isNotNull() & col("source_id").isNotNull()


def is_complete(features: Features) -> Column:
    """Check that no feature is null or NaN after derivation and imputation. Never returns null."""
    predicates = [f"`{name}` IS NOT NULL" for name in features]
    predicates += [
        f"NOT isnan(`{name}`)" for name in features if name not in _NEVER_NAN
    ]
    return expr(" AND ".join(predicates) or "true")


def as_doubles(features: Features) -> list[Column]:
    """Cast each feature to double, keeping its column name. Booleans become 0 or 1."""
    return [expr(f"double(`{name}`) AS `{name}`") for name in features]


def feature_array(features: Features) -> Column:
    """Assemble the features into a single array of doubles."""
    return expr("array({})".format(", ".join(f"double(`{name}`)" for name in features)))


def _wall_clock_seconds(ts_col: str) -> Column:
    """Return seconds since 0001-01-01, ignoring the session time zone and DST transitions."""
    return expr(
        f"bigint(CAST({ts_col} AS timestamp_ntz) - TIMESTAMP_NTZ '0001-01-01 00:00:00')"
    )
