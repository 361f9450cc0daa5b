"""Running sums and maxima over groups of any size.

A window function processes each group in a single task. That works for small groups, but not for
all values of a feature or all lines of a huge file. Such rows first get a ``segment`` column that
splits each group into contiguous segments. Each segment is scanned independently and then offset by
the aggregates of the preceding segments, so the group-wide window sees only one row per segment.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
)

from wreckoner.sources.storage import checkpointed

SEGMENT = "segment"
ROWS_PER_SEGMENT = 250_000


def segment_by_range(rows: DataFrame, *order: str | Column) -> DataFrame:
    """Assign segments by range partitioning on ``order``, which must start with the group keys."""
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_df.withColumn(
        SEGMENT, floor(monotonically_increasing_id() / ROWS_PER_SEGMENT)
    )


def scan_numbered_groups(
    rows: DataFrame,
    keys: Sequence[str],
    position_col: str,
    scan: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``scan`` to groups with row numbers in ``position_col``, segmenting only large groups.

    Usually all groups are small, and they share one shuffle however often they are scanned.
    """
    overflow_keys = rows.filter(col(position_col) >= ROWS_PER_SEGMENT).select(*keys)
    if overflow_keys.isEmpty():
        return scan(rows.repartition(*keys))
    large_group_keys = overflow_keys.distinct()
    segment = floor(col(position_col) / ROWS_PER_SEGMENT)
    small_groups_df = scan(
        rows.join(large_group_keys, list(keys), "left_anti").repartition(*keys)
    )
    large_groups_df = scan(
        rows.join(large_group_keys, list(keys), "left_semi").withColumn(
            SEGMENT, segment
        )
    )
    return small_groups_df.unionByName(large_groups_df, allowMissingColumns=True)


def is_segmented(rows: DataFrame) -> bool:
    """Return whether ``rows`` has a segment column."""
    return SEGMENT in rows.columns


def with_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``sums`` and ``maxima`` over a group's preceding rows, and ``totals`` over all its rows.

    For a group's first row, sums are 0 and maxima are null. Keys must not be null. Pass
    unsegmented rows only if all groups are known to be small.
    """
    sums, maxima, totals = sums or {}, maxima or {}, totals or {}
    if not is_segmented(rows):
        return rows.withColumns(
            _build_window_aggregates(keys, order, sums, maxima, totals)
        )

    # Checkpoint because segments are read twice and the sampled range boundaries must not change.
    rows = checkpointed(rows)
    segment_keys = [*keys, SEGMENT]
    offset_names = {name: f"{name}_outside" for name in (*sums, *maxima, *totals)}
    segment_aggs_df = rows.groupBy(*segment_keys).agg(
        *(
            F.sum(value).alias(offset_names[name])
            for name, value in {**sums, **totals}.items()
        ),
        *(F.max(value).alias(offset_names[name]) for name, value in maxima.items()),
    )
    offset_inputs = [
        {offset_names[n]: col(offset_names[n]) for n in names}
        for names in (sums, maxima, totals)
    ]
    offsets_df = segment_aggs_df.withColumns(
        _build_window_aggregates(keys, [SEGMENT], *offset_inputs)
    )
    local_aggs = _build_window_aggregates(segment_keys, order, sums, maxima, {})
    group_aggs = {
        **{name: local_aggs[name] + col(offset_names[name]) for name in sums},
        **{name: greatest(local_aggs[name], offset_names[name]) for name in maxima},
        **{name: col(offset_names[name]) for name in totals},
    }
    joined_df = rows.repartition(*segment_keys).join(offsets_df, segment_keys)
    return joined_df.withColumns(group_aggs).drop(*offset_names.values())


def _build_window_aggregates(
    keys: Sequence[str],
    order: Sequence[str | Column],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
    totals: Mapping[str, Column],
) -> dict[str, Column]:
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return {
        **{
            name: coalesce(F.sum(value).over(preceding_window), lit(0))
            for name, value in sums.items()
        },
        **{name: F.max(value).over(preceding_window) for name, value in maxima.items()},
        **{name: F.sum(value).over(group_window) for name, value in totals.items()},
    }
