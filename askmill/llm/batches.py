"""Helpers for running NumPy code on Arrow batches in Spark tasks with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from askmill.sources.workers import distribute_library

# Intermediate arrays are many times larger than the input text, so a task processes roughly this
# many bytes at a time, or a single text if it is longer.
CHUNK_BYTES = 1 << 20

# The JVM and the Python worker each hold several off-heap copies of a batch. Spark's 64 MB default
# is fine for narrow rows, which never reach it, but is too large for documents.
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(text: Column | str) -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8 sequences."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def pieces(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield one or more consecutive chunks of about ``CHUNK_BYTES``, never splitting a text."""
    return (texts[start:stop] for start, stop in _chunk_bounds(texts, CHUNK_BYTES))


def iter_text_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``chunk_bytes`` in the ``text`` column."""
    for batch in batches:
        yield from (
            batch[start:stop]
            for start, stop in _chunk_bounds(batch["text"], chunk_bytes)
        )


def _chunk_bounds(texts: pa.Array, chunk_bytes: int) -> Iterator[tuple[int, int]]:
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // chunk_bytes
    return pairwise([0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)])


def map_text(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to chunks of whole ``text`` values as an Arrow UDF of type ``return_type``.

    The function is broadcast. If it is a bound method of a model, the model is broadcast with it.
    """
    broadcast_func = share(spark, func)

    @F.arrow_udf(return_type)
    def apply_to_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [broadcast_func.value(chunk) for chunk in pieces(texts)]
        )

    return apply_to_texts(sanitize_text("text"))


def apply_to_groups(
    groups: GroupedData, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with any callable. Spark needs type hints, which a ``partial`` lacks."""

    def apply(group: pa.Table) -> pa.Table:
        return func(group)

    return groups.applyInArrow(apply, schema)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def share[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a model of bounded size and ship the code it depends on to the workers."""
    prepare_workers(spark)
    return spark.sparkContext.broadcast(value)


def prepare_workers(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, and ship the library to the workers."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    distribute_library(spark)
