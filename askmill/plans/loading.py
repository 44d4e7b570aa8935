"""Jobs that load, create and reset tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.operators.frames import union_all
from askmill.schema import FORUM_TABLES, SCHOOL_TABLES, STORED_TABLES, STRING
from askmill.school import School
from askmill.session import run_concurrently
from askmill.sources.dataset import Tables
from askmill.sources.warehouse import open_output, open_tables

__all__ = [
    "load_forum",
    "load_school",
    "departments_all",
    "create_tables",
    "reset_tables",
]


def load_forum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the forum tables as temp views and profile them to catch bad input early.

    Returns one row per declared column with its type, row count, null count and max string length.
    """
    return _load_tables(spark, data_dir, FORUM_TABLES)


def load_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the school tables as temp views and profile them as ``load_forum`` does."""
    return _load_tables(spark, data_dir, SCHOOL_TABLES)


def departments_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all departments, including those without professors."""
    return School.open(spark, data_dir).departments


def create_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the school tables to a new output and return their row counts.

    Fails if either table already exists in the output, to avoid overwriting live data.
    """
    warehouse = open_output(spark, data_dir, output_dir, reads=SCHOOL_TABLES)
    warehouse.require_absent(SCHOOL_TABLES)
    warehouse.commit(replace={name: warehouse[name] for name in SCHOOL_TABLES})
    return _count_rows_by_table(warehouse, SCHOOL_TABLES, "num_rows")


def reset_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reset the output's five forum tables to empty and return their previous row counts."""
    warehouse = open_output(spark, data_dir, output_dir, reads=[])
    previous_counts = _count_rows_by_table(warehouse, FORUM_TABLES, "rows_before")
    warehouse.reset_tables(FORUM_TABLES)
    return previous_counts


def _count_rows_by_table(tables: Tables, names: Iterable[str], label: str) -> DataFrame:
    return union_all(
        tables[name].agg(F.lit(name).alias("table_name"), F.count("*").alias(label))
        for name in names
    )


def _load_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> DataFrame:
    """Register and profile the tables, validating all first so an invalid one changes no views."""
    tables = open_tables(spark, data_dir)
    run_concurrently(spark, tables.verify, names)
    for name in names:
        tables[name].createOrReplaceTempView(name)
    return union_all(_profile_columns(name, tables[name]) for name in names)


def _profile_columns(name: str, rows: DataFrame) -> DataFrame:
    """Compute one row of stats per declared column in a single scan. Lengths are in code points."""
    column_stats = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(dtype).alias("data_type"),
            F.count("*").alias("num_rows"),
            (F.count("*") - F.count(column)).alias("num_nulls"),
            (F.max(F.length(column)) if dtype == STRING else F.lit(None))
            .cast("bigint")
            .alias("max_length"),
        )
        for position, (column, dtype) in enumerate(
            STORED_TABLES[name].types.items(), start=1
        )
    ]
    return rows.agg(F.array(*column_stats).alias("reports")).select(F.inline("reports"))
