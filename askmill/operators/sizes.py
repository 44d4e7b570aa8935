"""Size checks for broadcast joins and task count estimates for shuffles."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from askmill.functions.numbers import zero_if_null
from askmill.sources.scratch import materialize

# Maximum size of uncompressed text, as a multiple of the broadcast threshold.
TEXT_EXPANSION_FACTOR = 4

# This many narrow rows can be sorted or grouped in well under 100 MB.
ROWS_PER_TASK = 1 << 19


def estimate_num_tasks(spark: SparkSession, num_rows: float | None) -> int:
    """Return a task count that uses all cores, with at most ``ROWS_PER_TASK`` rows per task.

    Spark never increases the session's partition count and coalesces partitions by compressed
    size, so by default the number of rows per task grows with the tables.
    """
    return max(
        math.ceil((num_rows or 0) / ROWS_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )


def estimate_size(df: DataFrame) -> int:
    """Return Spark's size estimate in bytes, which is based on file sizes and ignores filters."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size(df) <= _get_broadcast_threshold(df)


def has_underestimated_text(df: DataFrame) -> bool:
    """Return whether ``df`` looks broadcastable but its text is too large once uncompressed.

    This happens with repeated long strings, which compress well in Parquet.
    """
    size_exprs = [_text_bytes(df[field.name], field.dataType) for field in df.schema]
    size_exprs = [size for size in size_exprs if size is not None]
    if not size_exprs or not fits_broadcast(df):
        return False
    [column_bytes] = df.agg(
        *[zero_if_null(F.sum(size)) for size in size_exprs]
    ).collect()
    return sum(column_bytes) > TEXT_EXPANSION_FACTOR * _get_broadcast_threshold(df)


def _text_bytes(column: Column, data_type: DataType) -> Column | None:
    """Return the byte length of a string or a nested type containing strings, otherwise None."""
    return (
        F.octet_length(column.cast("string"))
        if "string" in data_type.simpleString()
        else None
    )


def materialize_for_size_estimate(df: DataFrame) -> DataFrame:
    """Materialize a filtered ``df`` that looks too large to broadcast, to correct its estimate."""
    return df if fits_broadcast(df) else materialize(df)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
