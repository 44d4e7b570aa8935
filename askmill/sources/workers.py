"""Distribute the askmill package to a cluster's Python workers."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from askmill.sources.scratch import store_file

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def distribute_library(spark: SparkSession) -> None:
    """Ship askmill's source to executors once per SparkContext, so they need not install it."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark.sparkContext.addPyFile(store_file(spark, buffer.getvalue(), ".zip"))
    _contexts_with_library.add(spark.sparkContext)
