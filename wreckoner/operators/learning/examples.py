"""The dataset for training and evaluation: cleaned reports, each assigned to a split."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from wreckoner.functions.features import as_doubles
from wreckoner.functions.splits import TRAIN_TEST, assign_split
from wreckoner.operators.codes import (
    CategoryEncoder,
    build_category_encoder,
    count_categories,
)
from wreckoner.operators.preparation import clean_reports, usable, with_features
from wreckoner.plans.feature_sets import Features
from wreckoner.runtime import cached
from wreckoner.schema import N_LABELS

# Partition small tables for parallelism, and large tables to bound the partition size.
MIN_ROWS_PER_PARTITION = 10_000
MAX_ROWS_PER_PARTITION = 500_000
TARGET_PARTITIONS = 32

# Cap categorical cardinality, since trees keep statistics for every level at every node.
MAX_LEVELS = 1024


def _choose_partition_count(n_rows: int) -> int:
    """Return the partition count for iterative training, independent of cluster size."""
    parallelism = min(TARGET_PARTITIONS, n_rows // MIN_ROWS_PER_PARTITION)
    return max(2, parallelism, math.ceil(n_rows / MAX_ROWS_PER_PARTITION))


@dataclass(frozen=True)
class Examples:
    """Cleaned reports with unique ids, their approximate count, and categorical cardinalities.

    Rows are split by the fractions in ``shares``. Rows with the same ``split_by`` value are
    assigned to the same split.
    """

    rows: DataFrame
    n_rows: int
    n_levels: Mapping[str, int]
    shares: Mapping[str, float]
    split_by: str = "id"

    @classmethod
    def of(
        cls,
        reports: DataFrame,
        *extra_columns: str,
        shares: Mapping[str, float] = TRAIN_TEST,
        codes: CategoryEncoder | None = None,
    ) -> "Examples":
        """Build examples from raw reports, fitting an encoder on them if ``codes`` is omitted."""
        codes = codes or build_category_encoder(count_categories(reports))
        cleaned_df = clean_reports(with_features(reports, codes), *extra_columns)
        return cls(cleaned_df, codes.n_reports, codes.n_levels(), shares)

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrame."""
        return self.rows.sparkSession

    @contextmanager
    def cached(self) -> Iterator["Examples"]:
        """Yield these examples, evenly repartitioned and cached for iterative training.

        MLlib's sampling depends on partition and row order. Partitioning and sorting by id makes
        models independent of the input file layout, and lets a lost partition be recomputed
        deterministically.
        """
        partitioned_df = self.rows.repartition(
            _choose_partition_count(self.n_rows), "id"
        )
        with cached(partitioned_df.sortWithinPartitions("id")) as cached_df:
            yield replace(self, rows=cached_df)

    def usable(self, features: Features) -> DataFrame:
        """Return the rows that are usable for ``features``, with a ``split`` column."""
        split = assign_split(col(self.split_by), self.shares)
        return usable(self.rows, features).withColumn("split", split)

    def vectors(self, features: Features, categories: bool = True) -> DataFrame:
        """Return ``id``, ``split``, ``label`` and an MLlib ``features`` vector.

        Encoded features are treated as categorical if ``categories`` is true, else as numeric.
        """
        label = col("label").alias("label", metadata=_nominal_metadata(N_LABELS))
        input_cols = map(self._input, features) if categories else as_doubles(features)
        input_df = self.usable(features).select("id", "split", label, *input_cols)
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        return assembler.transform(input_df).select("id", "split", "label", "features")

    def levels(self, feature: str) -> int | None:
        """Return a feature's cardinality (at least 2), or None if it is not categorical."""
        if feature not in self.n_levels:
            return None
        if self.n_levels[feature] > MAX_LEVELS:
            raise ValueError(
                f"{feature} has over {MAX_LEVELS} levels, too many for a category"
            )
        return max(2, self.n_levels[feature])

    def _input(self, feature: str) -> Column:
        column = expr(f"double(`{feature}`) AS `{feature}`")
        n_levels = self.levels(feature)
        return (
            column.alias(feature, metadata=_nominal_metadata(n_levels))
            if n_levels
            else column
        )


def _nominal_metadata(n_levels: int) -> dict:
    return {"ml_attr": {"type": "nominal", "num_vals": n_levels}}
