"""Checks for the declared schema constraints that return the violating rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.operators.frames import union_all
from askmill.operators.joins import select_ids_as, lookup
from askmill.schema import (
    FOREIGN_KEYS,
    MAX_SHORT_TEXT_LENGTH,
    SHORT_TEXT_COLUMNS,
    STORED_TABLES,
    ForeignKey,
)
from askmill.sources.dataset import Tables


class ConstraintError(ValueError):
    """Raised when rows violate a constraint that the caller asked to enforce."""


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``ConstraintError`` with a few example rows if ``violations`` is not empty."""
    examples = violations.take(3)
    if examples:
        raise ConstraintError(f"{message}: {[row.asDict() for row in examples]}")


def missing_columns(targets: Iterable[str]) -> Column:
    """Return the names of a record's null columns that its ``target`` table requires.

    The result is null if ``target`` is not in ``targets``.
    """

    def missing_for_table(target: str) -> Column:
        required = STORED_TABLES[target].required
        return F.array(*[F.when(F.col(column).isNull(), column) for column in required])

    cases = [
        F.when(F.col("target") == target, missing_for_table(target))
        for target in targets
    ]
    return F.array_compact(F.coalesce(*cases))


def is_complete(targets: Iterable[str]) -> Column:
    """Return whether every column required by a record's ``target`` table is non-null."""
    complete = F.lit(False)
    for target in targets:
        matches = F.col("target").eqNullSafe(target)
        for column in STORED_TABLES[target].required:
            matches &= F.col(column).isNotNull()
        complete |= matches
    return complete


def enforce_not_null(df: DataFrame, table_name: str) -> DataFrame:
    """Add a lazy check that fails the write if ``id`` or a required column is null."""
    for column in ["id", *STORED_TABLES[table_name].required]:
        null_error = F.raise_error(f"{table_name}.{column} must not be null")
        df = df.withColumn(column, F.coalesce(column, null_error))
    return df


def find_overlong_texts(tables: Tables) -> DataFrame:
    """Return the ``length``, in code points, of each name and title that exceeds the limit."""
    lengths = union_all(
        tables[name]
        .withColumns({column: F.length(column).cast("bigint") for column in columns})
        .unpivot("id", list(columns), "column_name", "length")
        .select(F.lit(name).alias("table_name"), "column_name", "id", "length")
        for name, columns in SHORT_TEXT_COLUMNS.items()
    )
    return lengths.where(F.col("length") > MAX_SHORT_TEXT_LENGTH)


def already_saved(create_calls: DataFrame) -> DataFrame:
    """Return the create calls whose record already has an id, whether or not that id is stored."""
    return create_calls.where(F.col("id").isNotNull())


def get_stored_ids(tables: Tables, table_names: Iterable[str]) -> DataFrame:
    """Union the ids of the given tables as ``target`` (the table name) and ``id``."""
    return union_all(
        tables[name].select(F.lit(name).alias("target"), "id") for name in table_names
    )


def find_duplicate_ids(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the ids that are duplicated per ``target`` across stored and incoming records."""
    all_ids = union_all(
        [stored.select("target", "id"), incoming.select("target", "id", "seq")]
    )
    return (
        all_ids.where(F.col("id").isNotNull())
        .groupBy(F.col("target").alias("table_name"), "id")
        .agg(
            F.count_if(F.col("seq").isNull()).alias("num_stored"),
            F.count("seq").alias("num_incoming"),
            F.min("seq").alias("first_seq"),
        )
        .where(F.col("num_stored") + F.col("num_incoming") > 1)
    )


def find_orphans(
    tables: Tables, keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return each non-null foreign key value that has no parent, with the referencing row's id."""
    orphans = union_all(
        lookup(
            references,
            select_ids_as(tables[parent], "value"),
            "value",
            "left_anti",
            spread_by="id",
        )
        for parent, references in _group_references_by_parent(tables, keys).items()
    )
    return orphans.select(
        F.get(F.lit([key.table for key in keys]), "key").alias("table_name"),
        F.get(F.lit([key.column for key in keys]), "key").alias("column_name"),
        "id",
        F.get(F.lit([key.parent for key in keys]), "key").alias("parent_table"),
        F.col("value").alias("missing_id"),
    )


def find_referenced_parents(
    tables: Tables, keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return the parent rows referenced by the foreign keys, with a reference count for each."""
    return union_all(
        references.groupBy(F.col("value").alias("id"))
        .agg(F.count("*").alias("num_references"))
        .join(tables[parent].select("id"), "id", "left_semi")
        .select(F.lit(parent).alias("parent_table"), "id", "num_references")
        for parent, references in _group_references_by_parent(tables, keys).items()
    )


def _group_references_by_parent(
    tables: Tables, keys: Sequence[ForeignKey]
) -> dict[str, DataFrame]:
    """Union the non-null foreign key values per parent table, so each parent is joined once."""
    references_by_parent: dict[str, list[DataFrame]] = {}
    for key_index, key in enumerate(keys):
        children = tables[key.table].where(F.col(key.column).isNotNull())
        references = children.select(F.lit(key_index), "id", key.column).toDF(
            "key", "id", "value"
        )
        references_by_parent.setdefault(key.parent, []).append(references)
    return {parent: union_all(dfs) for parent, dfs in references_by_parent.items()}
