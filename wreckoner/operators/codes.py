"""Ordinal encoding of categorical columns by descending frequency."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    desc,
    inline,
    lit,
    nullif,
    struct,
    when,
)

from wreckoner.operators.keyed import salted_left_join
from wreckoner.operators.running import segment_by_range, with_preceding
from wreckoner.plans.feature_sets import ENCODED_COLUMNS

MAX_INLINE_VALUES = 1000


def count_categories(reports: DataFrame) -> DataFrame:
    """Return ``n_reports`` per categorical ``column_name`` and non-null ``value``."""
    return (
        reports.unpivot([], list(ENCODED_COLUMNS.values()), "column_name", "value")
        .filter(col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(count("*").alias("n_reports"))
    )


def add_unseen_categories(counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Add categories found only in ``new_counts`` with count 0, so they get the next free codes."""
    combined = counts.unionByName(new_counts.withColumn("n_reports", lit(0)))
    return combined.groupBy("column_name", "value").agg(
        F.sum("n_reports").alias("n_reports")
    )


def rank_categories(counts: DataFrame) -> DataFrame:
    """Assign a zero-based ``code`` by descending count, breaking ties in code point order."""
    order = [desc("n_reports"), "value"]
    segments = segment_by_range(counts, "column_name", *order)
    ranked = with_preceding(segments, ["column_name"], order, sums={"code": lit(1)})
    return ranked.select("column_name", "value", "n_reports", col("code").cast("int"))


@dataclass(frozen=True)
class InlineEncoder:
    """Category encoder that inlines a small mapping as query literals to avoid a join."""

    values: Mapping[str, Sequence[str]]
    n_reports: int

    def n_levels(self) -> dict[str, int]:
        """Return the cardinality of each encoded feature."""
        return {
            feature: len(self.values[column])
            for feature, column in ENCODED_COLUMNS.items()
        }

    def encode(self, rows: DataFrame, row_id: str) -> DataFrame:
        """Add the three encoded columns, mapping null and unseen values to null."""
        return rows.withColumns(
            {feature: self._code(column) for feature, column in ENCODED_COLUMNS.items()}
        )

    def _code(self, column: str) -> Column:
        categories = lit(list(self.values[column])).cast("array<string>")
        return (nullif(array_position(categories, col(column)), lit(0)) - 1).cast("int")


@dataclass(frozen=True)
class JoinEncoder:
    """Category encoder backed by a lookup table, suitable for any cardinality."""

    table: DataFrame
    n_reports: int

    def n_levels(self) -> dict[str, int]:
        """Return the cardinality of each encoded feature."""
        cardinalities = dict(self.table.groupBy("column_name").count().collect())
        return {
            feature: cardinalities.get(column, 0)
            for feature, column in ENCODED_COLUMNS.items()
        }

    def encode(self, rows: DataFrame, row_id: str) -> DataFrame:
        """Add the three encoded columns, mapping null and unseen values to null."""
        for feature, column in ENCODED_COLUMNS.items():
            lookup_df = self.table.filter(col("column_name") == column)
            lookup_df = lookup_df.select(
                col("value").alias(column), col("code").alias(feature)
            )
            rows = salted_left_join(rows, lookup_df, [column], row_id)
        return rows


class ConstantEncoder:
    """Encoder that maps every category to 0, to identify usable reports without a table scan."""

    def encode(self, rows: DataFrame, row_id: str) -> DataFrame:
        """Add the three encoded columns, preserving nulls."""
        codes = {
            feature: when(col(column).isNotNull(), 0)
            for feature, column in ENCODED_COLUMNS.items()
        }
        return rows.withColumns(codes)


# ``n_reports`` counts reports with a non-null ``sunrise_sunset``; nearly all are usable by models.
CategoryEncoder = InlineEncoder | JoinEncoder


def build_category_encoder(counts: DataFrame) -> CategoryEncoder:
    """Build an inline or join encoder from ``count_categories`` output, depending on its size."""
    entries = counts.limit(MAX_INLINE_VALUES + 1).collect()
    if len(entries) > MAX_INLINE_VALUES:
        ranked = rank_categories(counts)
        daylight_counts = ranked.filter(col("column_name") == "sunrise_sunset")
        return JoinEncoder(
            ranked, daylight_counts.agg(F.sum("n_reports")).first()[0] or 0
        )
    values = {column: [] for column in ENCODED_COLUMNS.values()}
    for entry in sorted(entries, key=lambda entry: (-entry.n_reports, entry.value)):
        values[entry.column_name].append(entry.value)
    daylight_counts = (
        entry.n_reports for entry in entries if entry.column_name == "sunrise_sunset"
    )
    return InlineEncoder(values, sum(daylight_counts))


def find_unencoded_values(feed: DataFrame, codes: CategoryEncoder) -> DataFrame:
    """Return one row per message and column with a ``missing`` or ``unseen`` category."""
    messages = feed.select("message_id", "id", *ENCODED_COLUMNS.values())
    column_structs = [
        struct(
            lit(column).alias("column_name"),
            col(column).alias("value"),
            col(feature).alias("code"),
        )
        for feature, column in ENCODED_COLUMNS.items()
    ]
    reason = when(col("value").isNull(), "missing").otherwise("unseen")
    return (
        codes.encode(messages, "message_id")
        .select("message_id", "id", inline(array(*column_structs)))
        .filter(col("code").isNull())
        .select("message_id", "column_name", "id", "value", reason.alias("reason"))
        .distinct()
    )
