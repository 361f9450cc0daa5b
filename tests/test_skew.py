"""Tests that skew-aware joins match a plain join and spread hot keys across partitions."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from wreckoner.operators import skew
from wreckoner.sources.tables import create_small_dataframe


@pytest.mark.parametrize("limit", ["BROADCAST_ROWS", "BROADCAST_BYTES", None])
def test_join_handles_hot_null_and_unmatched_keys(
    spark, as_if_large, monkeypatch, limit
):
    if limit:
        monkeypatch.setattr(skew, limit, 2)
    rows = [(n, [None, 1, 1, 1, 2, n][n % 6]) for n in range(30_000)]
    names_by_key = {None: "null", 1: "hot", 11: "rare", -1: "unused"}
    lookup_df = create_small_dataframe(
        spark, names_by_key.items(), "key int, name string"
    )
    assert skew.is_broadcastable(lookup_df) == (limit is None)

    left_df = create_small_dataframe(spark, rows, "id int, key int")
    joined_df = skew.skew_aware_join(left_df, lookup_df, ["key"], "id", "left")
    actual = joined_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row[:3] for row in actual) == [
        (*row, names_by_key.get(row[1])) for row in rows
    ]
    if limit:
        assert max(Counter(row.task for row in actual).values()) < 0.25 * len(rows)
