"""Helpers for creating, combining and deduplicating DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    fields = StructType.fromDDL(schema)
    nulls = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(*nulls).where(F.lit(False))


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` per key, using map-side partial aggregation."""
    value_columns = [column for column in df.columns if column not in keys]
    latest = F.max_by(F.struct(*value_columns), order_by).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def overlay(table: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``table`` with ``changes`` upserted on ``keys``."""
    return table.join(changes.select(*keys), list(keys), "left_anti").unionByName(
        changes
    )
