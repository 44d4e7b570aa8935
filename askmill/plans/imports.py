"""Jobs that load ``import_rows``, whose rows have no ids and reference parents by natural key.

A natural key resolves to the lowest matching id. A row with a null required value or an unresolved
required parent is rejected and consumes no id; a reply whose parent is not found becomes a root.
Each job commits its tables together with ``JOB_outcomes``, which it returns, and ``JOB_rejected``,
which holds the unmodified rejected rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.operators import imports
from askmill.operators.writes import REJECTED, get_inserted_rows
from askmill.schema import FORUM_TABLES, SCHOOL_TABLES, get_parent_tables
from askmill.sources.warehouse import open_output

__all__ = [
    "forum_import",
    "school_setup",
    "bulk_insert",
    "insert_with_lookup",
    "insert_links",
    "insert_replies",
]


def forum_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Seed the five forum tables from the import, overwriting any existing data."""
    warehouse = open_output(spark, data_dir, output_dir, reads=["import_rows"])
    rows = warehouse["import_rows"]
    outcomes = imports.replay_import(rows, FORUM_TABLES)
    output_columns = [_coalesce_user_id(), "question_id", "reply_id"]
    warehouse.restart(
        _build_changes("forum_import", rows, outcomes, FORUM_TABLES, output_columns)
    )
    return warehouse["forum_import_outcomes"]


def school_setup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Seed the school tables from the import. Fails if either already exists in the output."""
    warehouse = open_output(spark, data_dir, output_dir, reads=["import_rows"])
    warehouse.require_absent(SCHOOL_TABLES)
    rows = warehouse["import_rows"]
    outcomes = imports.replay_import(rows, SCHOOL_TABLES)
    output_columns = ["name", "first_name", "last_name", "department_id"]
    warehouse.commit(
        replace=_build_changes(
            "school_setup", rows, outcomes, SCHOOL_TABLES, output_columns
        )
    )
    return warehouse["school_setup_outcomes"]


def bulk_insert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append imported users and departments, which have no foreign keys to resolve."""
    return _append_new_rows(
        spark, data_dir, output_dir, "bulk_insert", ["users", "departments"], []
    )


def insert_with_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append imported questions and professors; ``parent_id`` is the author or department id."""
    targets = ["questions", "professors"]
    output_columns = [F.coalesce("user_id", "department_id").alias("parent_id")]
    return _append_new_rows(
        spark, data_dir, output_dir, "insert_with_lookup", targets, output_columns
    )


def insert_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append imported follows and likes, resolving their question and user foreign keys."""
    targets = ["question_follows", "question_likes"]
    output_columns = ["question_id", _coalesce_user_id()]
    return _append_new_rows(
        spark, data_dir, output_dir, "insert_links", targets, output_columns
    )


def insert_replies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append imported replies. A parent may already be stored or appear earlier in the import."""
    output_columns = ["question_id", "reply_id", "user_id"]
    return _append_new_rows(
        spark, data_dir, output_dir, "insert_replies", ["replies"], output_columns
    )


def _append_new_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    job: str,
    targets: Sequence[str],
    shown: Sequence[Column | str],
) -> DataFrame:
    """Append the rows not yet processed by an earlier run into the same output."""
    input_tables = {"import_rows", *targets, *get_parent_tables(targets)}
    warehouse = open_output(spark, data_dir, output_dir, input_tables)
    rows = warehouse.pending(warehouse["import_rows"], f"{job}_outcomes")
    outcomes = imports.append(warehouse, rows, targets)
    warehouse.commit(append=_build_changes(job, rows, outcomes, targets, shown))
    return warehouse[f"{job}_outcomes"]


def _build_changes(
    job: str,
    rows: DataFrame,
    outcomes: DataFrame,
    targets: Iterable[str],
    shown: Sequence[Column | str],
) -> dict[str, DataFrame]:
    rejected = outcomes.where(F.col("status") == REJECTED).select("seq")
    return {
        **get_inserted_rows(outcomes, targets),
        f"{job}_outcomes": outcomes.select(
            "seq", *_target_column_if_multiple(targets), "status", "id", *shown
        ),
        f"{job}_rejected": rows.join(rejected, "seq", "left_semi"),
    }


def _target_column_if_multiple(targets: Iterable[str]) -> list[str]:
    return ["target"] if len(list(targets)) > 1 else []


def _coalesce_user_id() -> Column:
    return F.coalesce("user_id", "follower_id").alias("user_id")
