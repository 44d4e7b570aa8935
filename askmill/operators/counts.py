"""Count the rows that reference a record. Counts are aggregated before they are joined."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.functions.numbers import zero_if_null


def count_by(
    df: DataFrame, column: str, count_column: str, key: str | None = None
) -> DataFrame:
    """Count rows per ``column`` value, returning ``key`` (default ``column``) and ``count_column``."""
    return df.groupBy(F.col(column).alias(key or column)).agg(
        F.count("*").alias(count_column)
    )


def with_counts(df: DataFrame, key: str, *count_tables: DataFrame) -> DataFrame:
    """Left join count tables, each with one row per ``key``. Missing counts default to 0."""
    count_columns = [
        column for table in count_tables for column in table.columns if column != key
    ]
    joined = df
    for table in count_tables:
        joined = joined.join(table, key, "left")
    return joined.select(
        *df.columns, *[zero_if_null(name).alias(name) for name in count_columns]
    )


def add_counts(
    counts: DataFrame, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows to upsert into ``counts``: the new totals for each key in ``increments``.

    Both inputs must have the same columns and one row per key.
    """
    matched = counts.join(increments.select(*keys), list(keys), "left_semi")
    totals = [F.sum(name).alias(name) for name in counts.columns if name not in keys]
    return matched.unionByName(increments).groupBy(*keys).agg(*totals)
