"""Lookup joins and deduplication for tables with heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

# With only one salt per partition, hash collisions would overload some and leave others empty.
SALTS_PER_PARTITION = 16


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order: str | Column
) -> DataFrame:
    """Return the first row for each key according to ``order``.

    Spark applies a window group limit before and after the shuffle, so a hot key shuffles only one
    row per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") == 1).drop("place")


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Left-join a lookup table that has one row per join key and is too large to broadcast.

    Rows are salted by ``row_id`` to spread each key across all shuffle partitions. Lookup rows are
    replicated only for the salts present in ``df``, so rare keys add no overhead.
    """
    n_salts = SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted_df = df.withColumn("salt", pmod(xxhash64(row_id), lit(n_salts)))
    salted_lookup_df = (
        salted_df.select(*keys, "salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, "salt"], "left").drop("salt")
