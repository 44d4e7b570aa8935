"""Jobs that replay the ``user_saves`` and ``school_creates`` call logs.

Results match running the calls sequentially in ``seq`` order; a rejected call does not block others.
Write jobs commit the target table together with each call's outcome, and skip calls that already
have one. This makes them idempotent and safe to rerun after an interruption or as the log grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.operators import writes
from askmill.operators.joins import select_ids_as, lookup
from askmill.sources.scratch import materialize
from askmill.sources.warehouse import Warehouse, open_output, open_tables

__all__ = [
    "user_save",
    "user_save_outcomes",
    "user_save_insert",
    "user_save_update",
    "department_create",
    "professor_create",
]


def user_save(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert ``users`` from the save calls: update if the call has an id, otherwise insert.

    Returns all users with ``last_seq``, the last call that wrote them. The table
    ``user_save_outcomes`` records each rejected call and each new id.
    """
    warehouse = open_output(spark, data_dir, output_dir, reads=["users", "user_saves"])
    calls = warehouse.pending(warehouse["user_saves"].distinct(), "user_save_outcomes")
    outcomes = materialize(writes.save(warehouse, calls, "users"))
    warehouse.commit(
        upsert={"users": writes.get_latest_saved_rows(outcomes, "users")},
        append={"user_save_outcomes": outcomes},
    )
    applied = writes.filter_applied_writes(warehouse["user_save_outcomes"])
    last_calls = applied.groupBy("id").agg(F.max("seq").alias("last_seq"))
    return warehouse["users"].join(last_calls, "id", "left")


def user_save_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail with each save call's status and the names it overwrote.

    This is a dry run; nothing is committed.
    """
    tables = open_tables(spark, data_dir)
    return writes.with_old_values(tables, _dry_run_user_saves(tables), "users").select(
        "seq",
        "status",
        "id",
        F.col("old.fname").alias("old_fname"),
        F.col("old.lname").alias("old_lname"),
    )


def user_save_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the users that the save calls would insert, each with its ``seq`` and new id."""
    outcomes = _dry_run_user_saves(open_tables(spark, data_dir))
    return outcomes.where(F.col("status") == writes.INSERTED).drop("status")


def user_save_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the net name changes to existing users, with old and new values."""
    tables = open_tables(spark, data_dir)
    before = tables["users"].toDF("id", "old_fname", "old_lname")
    after = writes.get_latest_saved_rows(_dry_run_user_saves(tables), "users")
    name_changed = (F.col("fname") != F.col("old_fname")) | (
        F.col("lname") != F.col("old_lname")
    )
    return before.hint("merge").join(after, "id").where(name_changed)


def department_create(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the requested departments and return each call's new id or rejection reason."""
    warehouse = open_output(
        spark, data_dir, output_dir, reads=["departments", "school_creates"]
    )
    return _create(warehouse, "departments").select("seq", "status", "new_id", "name")


def professor_create(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the requested professors and return each call's new id or rejection reason.

    An unknown department sets ``department_exists`` to false but does not block the insert.
    """
    input_tables = ["professors", "departments", "school_creates"]
    warehouse = open_output(spark, data_dir, output_dir, input_tables)
    outcomes = _create(warehouse, "professors")
    dept_ids = select_ids_as(warehouse["departments"], "department_id").withColumn(
        "known", F.lit(True)
    )
    return lookup(outcomes, dept_ids, "department_id", "left", spread_by="seq").select(
        "seq",
        "status",
        "new_id",
        "first_name",
        "last_name",
        "department_id",
        F.col("known").isNotNull().alias("department_exists"),
    )


def _dry_run_user_saves(tables: Warehouse) -> DataFrame:
    return writes.save(tables, tables["user_saves"].distinct(), "users")


def _create(warehouse: Warehouse, target: str) -> DataFrame:
    calls = warehouse.pending(
        warehouse["school_creates"].distinct(), "school_create_outcomes"
    )
    results = writes.create(
        calls, [target], writes.get_max_stored_ids(warehouse, [target])
    )
    outcomes = results.withColumnRenamed("id", "new_id")
    warehouse.commit(
        append={
            **writes.get_inserted_rows(results, [target]),
            "school_create_outcomes": outcomes,
        }
    )
    return warehouse["school_create_outcomes"].where(F.col("target") == target)
