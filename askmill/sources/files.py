"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from contextlib import closing
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def last_name(spark: SparkSession, folder: str, suffix: str) -> str | None:
    """Return the lexicographically last name in ``folder`` ending in ``suffix``, if any."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    fs, pattern = _resolve_hadoop_path(spark, f"{escaped_folder}/*{suffix}")
    # Glob results are sorted, so only the last one needs to be fetched from the JVM.
    matches = fs.globStatus(pattern)
    return matches[-1].getPath().getName() if matches else None


def read_parquet_column_names(df: DataFrame) -> set[str] | None:
    """Return the column names in the first input file's footer, or None if there are no files."""
    spark = df.sparkSession
    paths = df._jdf.inputFiles()
    if not len(paths):
        return None
    jvm = spark._jvm
    hadoop_path = getattr(jvm, "org.apache.hadoop.fs.Path")(
        getattr(jvm, "java.net.URI")(paths[0])
    )
    reader_class = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    with closing(
        reader_class.open(spark._jsc.hadoopConfiguration(), hadoop_path)
    ) as reader:
        schema = reader.getFileMetaData().getSchema()
        return {schema.getFieldName(index) for index in range(schema.getFieldCount())}


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a new file and return its fully qualified URI. Fails if the file exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return fs.makeQualified(hadoop_path).toUri().toString()


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a text file atomically by renaming a temporary file. Fails if the target exists."""
    fs, target = _resolve_hadoop_path(spark, f"{folder}/{name}")
    temp_path = f"{folder}/.{uuid4().hex}.draft"
    write_bytes(spark, temp_path, text.encode())
    if fs.exists(target) or not fs.rename(
        _resolve_hadoop_path(spark, temp_path)[1], target
    ):
        raise FileExistsError(f"{folder}/{name} was written by another job")


class TemporaryFolder:
    """A new subfolder of ``parent``, deleted on request or on JVM exit. ``parent`` is preserved."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/askmill-scratch-{uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
