"""Insert rows that have no ids and reference their parent rows by natural key."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.functions.text import text_key
from askmill.operators.constraints import is_complete
from askmill.operators.finders import first_matches
from askmill.operators.frames import union_all
from askmill.operators.joins import lookup
from askmill.operators.writes import INSERTED, REJECTED, assign_ids, get_max_stored_ids
from askmill.schema import (
    STORED_TABLES,
    get_foreign_keys,
    group_by_dependency_level,
    get_parent_tables,
)
from askmill.sources.dataset import Tables
from askmill.sources.scratch import materialize


@dataclass(frozen=True)
class NaturalKey:
    """A parent reference that matches an import row's ``field`` to the parent's ``column``."""

    field: str
    column: str


NATURAL_KEYS = {
    "users": NaturalKey("first_name", "fname"),
    "questions": NaturalKey("title", "title"),
    "replies": NaturalKey("parent_body", "body"),
    "departments": NaturalKey("department_name", "name"),
}

# Maps stored column names to import field names where they differ.
IMPORT_FIELD_MAP = {
    "fname": "first_name",
    "lname": "last_name",
    "name": "department_name",
}


def append(tables: Tables, rows: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Resolve and validate the import rows for ``targets`` against the existing tables.

    The result has ``seq``, ``target``, ``status`` and the columns of the target tables. A target
    column is null if it is not in the row's table or the row is rejected.
    """
    parents = {
        name: tables[name].withColumn("seq", F.lit(None).cast("bigint"))
        for name in get_parent_tables(targets)
    }
    return _resolve_inserts(rows, targets, parents, get_max_stored_ids(tables, targets))


def replay_import(rows: DataFrame, targets: Iterable[str]) -> DataFrame:
    """Resolve the import rows for ``targets`` as if inserted sequentially into empty tables.

    A row can only reference earlier accepted rows. Processing tables in dependency order and
    comparing ``seq`` enforces this, so the number of passes depends on the schema, not the data.
    """
    parents, results = {}, []
    for level in group_by_dependency_level(targets):
        results.append(_resolve_inserts(rows, level, parents, {}))
        parents |= {name: _filter_accepted(results[-1], name) for name in level}
    return union_all(results)


def find_ambiguous_names(tables: Tables, rows: DataFrame) -> DataFrame:
    """Find import rows whose natural key matches more than one parent row.

    Returns ``chosen_id`` and ``num_matches`` per import row and ``parent_table``.
    """

    def find_for_parent(parent: str, natural_key: NaturalKey) -> DataFrame:
        child_tables = [
            name for name in STORED_TABLES if parent in get_parent_tables([name])
        ]
        child_rows = rows.where(
            F.col("target").isin(child_tables) & F.col(natural_key.field).isNotNull()
        )
        lookup_keys = child_rows.select(
            "seq", text_key(natural_key.field).alias("_name")
        )
        parent_rows = tables[parent].withColumn("_name", text_key(natural_key.column))
        duplicate_keys = first_matches(parent_rows, ["_name"]).where(
            F.col("num_matches") > 1
        )
        return (
            lookup(lookup_keys, duplicate_keys, "_name", spread_by="seq")
            .select("seq", F.lit(parent), "id", "num_matches")
            .toDF("seq", "parent_table", "chosen_id", "num_matches")
        )

    return union_all(
        find_for_parent(parent, natural_key)
        for parent, natural_key in NATURAL_KEYS.items()
    )


def _resolve_inserts(
    rows: DataFrame,
    targets: Sequence[str],
    parents: Mapping[str, DataFrame],
    max_ids: Mapping[str, int],
) -> DataFrame:
    """Accept or reject rows for mutually independent tables, assigning ids above ``max_ids``."""
    value_columns = list(
        dict.fromkeys(
            name for target in targets for name in STORED_TABLES[target].values
        )
    )
    required = {name for target in targets for name in STORED_TABLES[target].required}
    resolved = _with_required_parents(
        rows.where(F.col("target").isin(*targets)), targets, parents
    )
    fields = [
        F.col(IMPORT_FIELD_MAP.get(name, name)).alias(name)
        for name in value_columns
        if name in required
    ]
    records = resolved.select("seq", "target", "parent_body", *fields)
    records = assign_ids(records, is_complete(targets), max_ids).withColumnRenamed(
        "new_id", "id"
    )
    if "replies" in targets:
        records = _with_parent_replies(records, parents.get("replies"))

    is_accepted = F.col("id").isNotNull()

    def build_output_column(column: str) -> Column:
        tables_with_column = [
            target for target in targets if column in STORED_TABLES[target].types
        ]
        return F.when(
            is_accepted & F.col("target").isin(tables_with_column), F.col(column)
        ).alias(column)

    status = F.when(is_accepted, INSERTED).otherwise(REJECTED).alias("status")
    return records.select(
        "seq", "target", status, "id", *map(build_output_column, value_columns)
    )


def _with_required_parents(
    rows: DataFrame, targets: Sequence[str], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the foreign keys that reference other tables, using one join per parent table."""
    foreign_keys = [
        key
        for target in targets
        for key in get_foreign_keys(target)
        if key.parent != target
    ]
    resolved = rows
    for parent in sorted({key.parent for key in foreign_keys}):
        columns = sorted({key.column for key in foreign_keys if key.parent == parent})
        resolved = _resolve_parent_ids(
            resolved, NATURAL_KEYS[parent], parents[parent], columns, skew_of=rows
        )
    return resolved


def _with_parent_replies(
    records: DataFrame, stored_replies: DataFrame | None
) -> DataFrame:
    """Add ``reply_id``. A missing parent never rejects a row, so this can follow id assignment."""
    imported_replies = _filter_accepted(records, "replies")
    candidates = (
        imported_replies
        if stored_replies is None
        else union_all([stored_replies, imported_replies])
    )
    return materialize(
        _resolve_parent_ids(
            records, NATURAL_KEYS["replies"], candidates, ["reply_id"], records
        )
    )


def _filter_accepted(records: DataFrame, table: str) -> DataFrame:
    return records.where((F.col("target") == table) & F.col("id").isNotNull())


def _resolve_parent_ids(
    rows: DataFrame,
    natural_key: NaturalKey,
    candidates: DataFrame,
    columns: Sequence[str],
    skew_of: DataFrame,
) -> DataFrame:
    """Set ``columns`` to the minimum id among the matching candidates that precede each row.

    Ids increase with ``seq``, so only the match with the minimum id needs to be checked.
    Candidates that are already stored have a null ``seq``.
    """
    first_parents = candidates.groupBy(text_key(natural_key.column).alias("_name")).agg(
        F.min("id").alias("_parent"), F.min_by("seq", "id").alias("_since")
    )
    join_key = {"_name": text_key(natural_key.field)}
    keyed = rows.withColumns(join_key)
    skew_source = skew_of.withColumns(join_key)
    joined = lookup(
        keyed, first_parents, "_name", "left", spread_by="seq", skew_of=skew_source
    )
    parent_id = F.when(
        F.col("_since").isNull() | (F.col("_since") < F.col("seq")), F.col("_parent")
    )
    return joined.select(
        *rows.columns, *[parent_id.alias(column) for column in columns]
    )
