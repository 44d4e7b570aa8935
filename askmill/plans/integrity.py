"""Constraint checks, and a job that removes orphan rows to restore referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.operators import constraints
from askmill.operators.cascade import find_cascade_deletes
from askmill.operators.frames import union_all
from askmill.operators.imports import find_ambiguous_names
from askmill.operators.joins import lookup
from askmill.operators.records import MISSING_VALUE, parse_records
from askmill.schema import STORED_TABLES
from askmill.sources.warehouse import open_output, open_tables

__all__ = [
    "check_not_null",
    "check_primary_key",
    "check_foreign_keys",
    "check_referenced_parents",
    "check_unsaved",
    "check_text_lengths",
    "check_reply_questions",
    "check_import_names",
    "prune_orphans",
]


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report NOT NULL violations in the raw feed, one row per record and missing column."""
    records = parse_records(open_tables(spark, data_dir)["raw_records"])
    missing_column = F.explode(constraints.missing_columns(STORED_TABLES)).alias(
        "column_name"
    )
    incomplete_records = records.where(F.col("status") == MISSING_VALUE)
    return incomplete_records.select("seq", missing_column, "target").distinct()


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report primary key conflicts within the raw feed or with stored rows, before ingestion."""
    tables = open_tables(spark, data_dir)
    incoming = (
        parse_records(tables["raw_records"]).select("seq", "target", "id").distinct()
    )
    return constraints.find_duplicate_ids(
        constraints.get_stored_ids(tables, STORED_TABLES), incoming
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign key violations, one per child row and key. Writes don't enforce these keys."""
    return constraints.find_orphans(open_tables(spark, data_dir))


def check_referenced_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each referenced parent row with the number of references its deletion would break."""
    return constraints.find_referenced_parents(open_tables(spark, data_dir))


def check_unsaved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report create calls with a non-null id, which indicates an already saved record."""
    calls = open_tables(spark, data_dir)["school_creates"]
    return constraints.already_saved(calls).select("seq", "target", "id").distinct()


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overlong names and titles, which a stricter database would reject or truncate."""
    return constraints.find_overlong_texts(open_tables(spark, data_dir))


def check_reply_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report replies whose question differs from their parent's, which foreign keys can't catch."""
    replies = open_tables(spark, data_dir)["replies"].select(
        "id", "question_id", "reply_id"
    )
    parents = replies.select("id", "question_id").toDF("reply_id", "parent_question_id")
    return (
        lookup(replies.dropna(subset="reply_id"), parents, "reply_id", spread_by="id")
        .where(F.col("question_id") != F.col("parent_question_id"))
        .select(*replies.columns, "parent_question_id")
    )


def check_import_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report natural keys that match multiple stored rows, before an import is appended.

    The import would silently use ``chosen_id``, the lowest matching id, which may be incorrect.
    """
    tables = open_tables(spark, data_dir)
    return find_ambiguous_names(tables, tables["import_rows"])


def prune_orphans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a consistent copy of the seven tables by applying a cascading delete to orphan rows.

    If a table already exists in the output, that version is pruned. Returns the ids deleted by this
    run; ``direct`` marks rows that were orphans before the cascade. Deleted rows are appended to
    the ``quarantine/NAME`` tables.
    """
    warehouse = open_output(spark, data_dir, output_dir, reads=STORED_TABLES)
    deletes = find_cascade_deletes(warehouse)
    copied = {name: warehouse[name] for name in STORED_TABLES if name not in warehouse}
    pruned = {
        name: warehouse[name].join(ids, "id", "left_anti")
        for name, ids in deletes.items()
    }
    quarantined = {
        f"quarantine/{name}": warehouse[name].join(ids, "id")
        for name, ids in deletes.items()
    }
    warehouse.commit(replace=copied | pruned, append=quarantined)
    return union_all(
        ids.select(F.lit(name).alias("table_name"), "id", "direct")
        for name, ids in deletes.items()
    )
