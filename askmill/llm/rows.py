"""Helpers for passing full document rows through joins without column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.operators.joins import bloom_filter_rows


def pack_columns(docs: DataFrame) -> Column:
    """Pack all columns into a struct so they cannot collide with an operator's own columns."""
    return F.struct(docs["*"])


def document_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a join key that works with null or duplicate ids."""
    parts = [F.concat_ws("", "doc_id"), F.col("text")]
    return F.unhex(F.sha2(F.concat_ws(":", *parts), 256)).alias("key")


def fetch_by_key(docs: DataFrame, keys: DataFrame, value: Column) -> DataFrame:
    """Join ``keys``, which must be unique on ``key``, to the ``value`` of one matching document.

    Rows are pre-filtered and partially deduplicated before the shuffle. Among rows with the same
    id and text, the one whose remaining columns sort first as a string is selected.
    """
    other_cols = [
        f"`{name.replace('`', '``')}`" for name in docs.columns if name != "text"
    ]
    rows = docs.select(
        document_key(), value.alias("value"), F.struct(*other_cols).alias("others")
    )
    rows = bloom_filter_rows(rows, keys, "key")
    first_value = F.min_by("value", F.col("others").cast("string")).alias("value")
    # Force a sort-merge join: Spark underestimates the size of the texts and may broadcast them.
    return rows.groupBy("key").agg(first_value).join(keys.hint("merge"), "key")
