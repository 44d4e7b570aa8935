"""Test helpers for writing small tables and comparing results regardless of row order."""

import importlib
import importlib.util
import itertools
import math
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.jobs import JOBS
from askmill.schema import TABLES
from askmill.sources import files

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def salt_small_tables():
    return mock.patch("askmill.operators.joins.MIN_HOT_ROWS", 1)


def create_arrow_table(name, rows):
    """Build a declared table from tuples in schema order or dicts (missing keys become null)."""
    table = TABLES[name]
    schema = pa.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in table.types.items()]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_bigint_df(spark, rows, *columns):
    """Create a DataFrame in which every column is a bigint."""
    values = [pa.array(column, pa.int64()) for column in zip(*rows)]
    return spark.createDataFrame(pa.table(values, names=columns))


def add_file(folder, name, rows):
    """Add one Parquet file to a table in ``folder``."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(name, rows), table_dir / f"{uuid4().hex}.parquet")


def write_tables(folder, **tables):
    """Write all declared tables and return the folder path. Omitted tables are written empty."""
    for name in TABLES:
        add_file(folder, name, tables.get(name, []))
    return str(folder)


def read_rows(folder, name):
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def get_job_sql(job_name):
    """Return the reference SQL for a job, or None if it has none."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


def run_sql(sql, folder):
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.register(name, pq.read_table(Path(folder) / f"{name}.parquet"))
        return conn.sql(sql).to_arrow_table()


def collect_sorted_rows(result):
    """Collect the rows of a DataFrame or Arrow table as sorted tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        zip(*[map(_normalize_value, column.to_pylist()) for column in table.columns])
    )


def sort_rows(rows):
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_results_equal(actual, expected):
    """Assert that columns, types and rows match an Arrow table (doubles to a relative 1e-9)."""
    table = actual.toArrow()
    assert table.column_names == expected.column_names
    assert [_normalize_type(field.type) for field in table.schema] == [
        _normalize_type(field.type) for field in expected.schema
    ]
    assert table.num_rows == expected.num_rows
    for got, wanted in zip(collect_sorted_rows(table), collect_sorted_rows(expected)):
        assert got == wanted or all(map(_close, got, wanted)), f"{got} != {wanted}"


def get_physical_plan(result):
    """Return the physical plan as a string."""
    return result._jdf.queryExecution().executedPlan().toString()


def get_largest_task_share(result):
    """Return the fraction of rows in the largest output partition of the final stage."""
    row_counts = Counter(
        result.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(row_counts.values()) / row_counts.total()


def count_shuffled_rows(result):
    """Run the query and count shuffle records written, excluding already materialized steps."""

    def sum_shuffle_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        children = node.children()
        metric = node.metrics().get("shuffleRecordsWritten")
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    result.collect()
    return sum_shuffle_records(result._jdf.queryExecution().executedPlan())


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_at_commit(number, published=False):
    """Simulate a crash at the nth commit, once data is written, before or after publishing."""
    original_publish = files.publish_text
    commit_counter = itertools.count(1)

    def publish_or_stop(*args):
        should_stop = next(commit_counter) == number
        if published or not should_stop:
            original_publish(*args)
        if should_stop:
            raise Stopped

    with mock.patch.object(files, "publish_text", publish_or_stop):
        yield


@contextmanager
def override_settings(spark, values):
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _normalize_type(arrow_type):
    if pa.types.is_list(arrow_type):
        return [_normalize_type(arrow_type.value_type)]
    if pa.types.is_struct(arrow_type):
        return {field.name: _normalize_type(field.type) for field in arrow_type}
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def _close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted
