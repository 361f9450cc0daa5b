"""Carrying a caller's columns through an operator, and dealing rows out to groups and tasks."""

from collections.abc import Iterable
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64


def named(name: str) -> Column:
    """The column of exactly this name, even if it holds dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def row_struct(frame: DataFrame, without: Iterable[str] = ()) -> Column:
    """The columns of ``frame`` as one struct named ``row``; ``select("row.*")`` unpacks it."""
    return struct(*map(named, frame.drop(*without).columns)).alias("row")


def assign_group(n_groups: int | Column, *by: str | Column) -> Column:
    """A group number below ``n_groups`` that a row keeps when its partition is recomputed."""
    return pmod(xxhash64(*by), lit(n_groups))


def repartition_by_group(
    rows: DataFrame, group: str, n_groups: int, per_task: int = 1
) -> DataFrame:
    """Shuffle rows by the int column ``group``, giving every task the same number of groups.

    Hashing would give some tasks several large groups and others none. The number of tasks follows
    the data, whatever the session's number of shuffle partitions.
    """
    for_all_cores = min(n_groups, 8 * rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartitionById(max(for_all_cores, ceil(n_groups / per_task)), group)
