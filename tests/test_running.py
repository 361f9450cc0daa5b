"""Tests for operators that mitigate data skew from hot keys."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, spark_partition_id

from wreckoner.operators import running
from wreckoner.operators.keyed import first_per_key, salted_left_join
from wreckoner.sources.tables import create_small_dataframe


@pytest.mark.parametrize("cut", ["not at all", "by range", "by position"])
def test_running_aggregates_match_python_reference(
    spark, as_if_large, monkeypatch, cut
):
    monkeypatch.setattr(running, "ROWS_PER_SEGMENT", 10)
    rng = random.Random(4)
    rows = [
        (rng.choice("aaab"), pos, rng.choice([None, -3, 1, pos])) for pos in range(200)
    ]
    rows += [("small", 0, 5), ("small", 1, 2)]
    df = create_small_dataframe(spark, rows, "key string, place int, value int")

    def add_running_aggregates(groups_df):
        value = col("value")
        return running.with_preceding(
            groups_df,
            ["key"],
            ["place"],
            {"before": value},
            {"highest": value},
            {"total": value},
        )

    if cut == "by position":
        actual = running.scan_numbered_groups(
            df, ["key"], "place", add_running_aggregates
        ).collect()
    elif cut == "by range":
        actual = add_running_aggregates(
            running.segment_by_range(df, "key", "place")
        ).collect()
    else:
        actual = add_running_aggregates(df).collect()
    assert len(actual) == len(rows)
    for row in actual:
        group = [(pos, n) for key, pos, n in rows if key == row.key and n is not None]
        preceding = [value for pos, value in group if pos < row.place]
        assert (row.before, row.highest) == (
            sum(preceding),
            max(preceding, default=None),
        )
        assert row.total == sum(value for _, value in group)


def max_partition_size(df, retained_col: str) -> int:
    sizes_df = df.groupBy(spark_partition_id()).agg(count("*"), F.max(retained_col))
    return max(size for _, size, _ in sizes_df.collect())


def test_large_group_is_split_across_partitions(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(running, "ROWS_PER_SEGMENT", 100)
    df = running.segment_by_range(
        spark.range(8000).withColumn("key", lit(1)), "key", "id"
    )
    numbered_df = running.with_preceding(df, ["key"], ["id"], sums={"number": lit(1)})
    assert numbered_df.filter("number != id").isEmpty()
    assert max_partition_size(numbered_df, "number") < 4000


def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_large):
    join_key = expr("CASE WHEN id > 1 THEN 1 WHEN id = 1 THEN 2 END")
    left_df = spark.range(8000).withColumn("key", join_key)
    lookup_df = create_small_dataframe(
        spark, [(1, "hot"), (3, "unused")], "key int, name string"
    )
    joined_df = salted_left_join(left_df, lookup_df, ["key"], "id")
    assert dict(joined_df.groupBy("name").count().collect()) == {"hot": 7998, None: 2}
    assert max_partition_size(joined_df, "name") < 4000


def test_first_per_key_reduces_rows_before_shuffle(spark, capsys):
    df = spark.range(100).withColumn("key", col("id") % 2)
    deduplicated_df = first_per_key(df, ["key"], desc("id"))
    deduplicated_df.explain()
    assert "Partial" in capsys.readouterr().out.partition("Exchange")[2]
    assert sorted(row.id for row in deduplicated_df.collect()) == [98, 99]
