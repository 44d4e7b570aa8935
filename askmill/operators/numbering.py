"""Distributed row numbers, running totals and lag values that scale to large groups.

A window function sorts each group in a single task. These operators range-partition by the sort
order instead, so a large group spans many tasks and only per-partition summaries are exchanged.
Range boundaries are sampled and can differ between runs, so the partitioned rows are materialized.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askmill.functions.numbers import zero_if_null
from askmill.sources.scratch import materialize

_RANGE_COLUMN = "_range"
_SERIES_COLUMN = "_series"
_CARRY_COLUMN = "_carry"


def with_index(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    series: Column | None = None,
) -> DataFrame:
    """Add a 1-based row number ordered by ``order_by``, which must have no ties.

    ``series`` optionally splits the rows into a few independently numbered groups; rows where it
    is null get a null row number. For many groups, use ``with_position``.
    """
    partitioned = materialize(
        df.withColumn(_SERIES_COLUMN, F.lit(0) if series is None else series)
        .repartitionByRange(_SERIES_COLUMN, *order_by)
        .sortWithinPartitions(_SERIES_COLUMN, *order_by)
        .withColumns(
            {
                _RANGE_COLUMN: F.spark_partition_id(),
                name: F.monotonically_increasing_id(),
            }
        )
    )
    # About one row per partition. The generated ids are already consecutive within a partition.
    partition_stats = (
        partitioned.dropna(subset=_SERIES_COLUMN)
        .groupBy(_SERIES_COLUMN, _RANGE_COLUMN)
        .agg(F.min(name), F.count("*"))
    )
    index = F.lit(None).cast("bigint")
    for series_key, series_stats in groupby(
        sorted(partition_stats.collect()), key=lambda row: row[_SERIES_COLUMN]
    ):
        offsets, next_index = [], 1
        for _, partition_id, min_id, count in series_stats:
            offsets += [0] * (partition_id - len(offsets)) + [next_index - min_id]
            next_index += count
        row_number = F.col(name) + F.get(F.lit(offsets), _RANGE_COLUMN)
        index = F.when(F.col(_SERIES_COLUMN) == series_key, row_number).otherwise(index)
    return partitioned.select(*df.columns, index.alias(name))


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row.

    The ``group_by`` columns must not be null, and ``order_by`` must have no ties within a group.
    """
    partitioned = _range_partition(df, group_by, order_by)
    preceding_ranges = (
        Window.partitionBy(*group_by)
        .orderBy(_RANGE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_carry = _with_carry(
        partitioned, group_by, F.sum(value), F.sum("_summary").over(preceding_ranges)
    )
    local_window = Window.partitionBy(_RANGE_COLUMN, *group_by).orderBy(*order_by)
    total = F.sum(value).over(
        local_window.rowsBetween(Window.unboundedPreceding, 0)
    ) + zero_if_null(_CARRY_COLUMN)
    return with_carry.select(*df.columns, total.alias(name))


def with_position(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_total(df, group_by, order_by, F.lit(1), name)


def with_previous(
    df: DataFrame, group_by: Sequence[str], order_by: str, value: Column, name: str
) -> DataFrame:
    """Add the previous row's ``value`` within each group, or null for the group's first row.

    ``value`` must not be null.
    """
    partitioned = _range_partition(df, group_by, [order_by])
    range_window = Window.partitionBy(*group_by).orderBy(_RANGE_COLUMN)
    with_carry = _with_carry(
        partitioned,
        group_by,
        F.max_by(value, order_by),
        F.lag("_summary").over(range_window),
    )
    previous = F.lag(value).over(
        Window.partitionBy(_RANGE_COLUMN, *group_by).orderBy(order_by)
    )
    return with_carry.select(
        *df.columns, F.coalesce(previous, _CARRY_COLUMN).alias(name)
    )


def _range_partition(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    partitioned = df.repartitionByRange(*group_by, *order_by)
    return materialize(partitioned.withColumn(_RANGE_COLUMN, F.spark_partition_id()))


def _with_carry(
    partitioned: DataFrame, group_by: Sequence[str], summary: Column, carry: Column
) -> DataFrame:
    """Add each group's carry-over value from the preceding range partitions.

    Only the first group in a partition can start in an earlier one, so at most one row per
    partition is broadcast.
    """
    carry_values = (
        partitioned.groupBy(_RANGE_COLUMN, *group_by)
        .agg(summary.alias("_summary"))
        .select(_RANGE_COLUMN, *group_by, carry.alias(_CARRY_COLUMN))
        .where(F.col(_CARRY_COLUMN).isNotNull())
    )
    return partitioned.join(
        F.broadcast(carry_values), [_RANGE_COLUMN, *group_by], "left"
    )
