"""Intermediate results, written to the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts the lineage, outlives any executor and gives the optimizer its true size.
"""

from __future__ import annotations

import tempfile
import warnings
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from askmill.sources import files

_app_temp_folders: dict[str, files.TemporaryFolder] = {}
_scoped_temp_folder: ContextVar[files.TemporaryFolder | None] = ContextVar(
    "scratch", default=None
)


@cache
def _create_local_folder() -> str:
    return tempfile.mkdtemp(prefix="askmill-")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be set outside local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if sc.master.partition("[")[0] == "local":
        return (folder or _create_local_folder()).rstrip("/")
    if not folder:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    if folder.startswith("file:"):
        warnings.warn(
            f"{folder} must be a mount that all executors share", stacklevel=1
        )
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, path: str | None) -> str:
    """Return ``path`` if given, otherwise a unique path under the shared folder."""
    return path or f"{get_shared_folder(spark)}/askmill-output-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything that this thread materialized within the block."""
    folder = files.TemporaryFolder(spark, get_shared_folder(spark))
    token = _scoped_temp_folder.set(folder)
    try:
        yield
    finally:
        _scoped_temp_folder.reset(token)
        folder.remove()


def _get_app_temp_folder(spark: SparkSession) -> files.TemporaryFolder:
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _app_temp_folders:
        _app_temp_folders[shared_folder] = files.TemporaryFolder(spark, shared_folder)
    return _app_temp_folders[shared_folder]


def store_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Write a file that all executors can read until the application ends, and return its URI."""
    return files.write_bytes(
        spark, f"{_get_app_temp_folder(spark).path}/{uuid4().hex}{suffix}", content
    )


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to temporary Parquet files and return a DataFrame that reads them.

    The result is valid until the enclosing ``scratch_scope`` or the application ends. It is bound
    to ``spark``, which defaults to the session of ``rows``. Filters on the ``partition_by`` column
    benefit from partition pruning.
    """
    spark = spark or rows.sparkSession
    return _write_and_reload(rows, spark, _generate_scratch_path(spark), partition_by)


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step`` and delete its intermediate results."""
    path = _generate_scratch_path(spark)
    with scratch_scope(spark):
        return _write_and_reload(step(), spark, path)


def _generate_scratch_path(spark: SparkSession) -> str:
    return f"{(_scoped_temp_folder.get() or _get_app_temp_folder(spark)).path}/{uuid4().hex}"


def _write_and_reload(
    rows: DataFrame, spark: SparkSession, path: str, partition_by: str | None = None
) -> DataFrame:
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the named aggregate metrics over the result."""
    # An Observation would avoid the second scan, but in Spark 4.1 it leaves the session unable to
    # serialize any MLlib model that has a training summary.
    materialized = materialize(rows)
    [metrics_row] = materialized.agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    ).collect()
    return materialized, metrics_row.asDict()
