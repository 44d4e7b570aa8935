"""Batch inserts and updates from a call log, equivalent to running the calls sequentially.

``create``, ``save`` and ``ingest`` take calls with a unique ``seq`` and return *resolved* calls,
which have a ``status`` and the ``id`` they write. No table is modified here; ``get_inserted_rows``
and ``get_latest_saved_rows`` return the rows to commit.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.operators.constraints import is_complete, get_stored_ids
from askmill.operators.frames import latest_per_key, union_all
from askmill.operators.joins import lookup
from askmill.operators.numbering import with_index, with_previous
from askmill.operators.records import MISSING_VALUE, VALID
from askmill.schema import STORED_TABLES
from askmill.sources.dataset import Tables

INSERTED = "inserted"
UPDATED = "updated"
REJECTED = "rejected"
NO_MATCH = "no_match"
ALREADY_SAVED = "already_saved"
ID_TAKEN = "id_taken"


def get_max_ids(ids: DataFrame) -> dict[str, int]:
    """Return the maximum ``id`` per ``target`` table, omitting tables with no ids."""
    non_null_ids = ids.where(F.col("id").isNotNull())
    return dict(non_null_ids.groupBy("target").agg(F.max("id")).collect())


def get_max_stored_ids(tables: Tables, table_names: Iterable[str]) -> dict[str, int]:
    return get_max_ids(get_stored_ids(tables, table_names))


def assign_ids(
    df: DataFrame, needs_id: Column, max_ids: Mapping[str, int]
) -> DataFrame:
    """Add ``new_id``: consecutive per ``target`` in ``seq`` order, null unless the row needs one.

    A table's ids start above its entry in ``max_ids``, or at 1. The result is materialized, so the
    ids are stable across reads.
    """
    id_offsets = [
        F.when(F.col("target") == target, max_id) for target, max_id in max_ids.items()
    ]
    new_id = F.try_add(F.coalesce(*id_offsets, F.lit(0)), "new_id")
    overflow_error = F.raise_error(F.concat("target", F.lit(" has no 64-bit ids left")))
    numbered = with_index(
        df, ["seq"], "new_id", series=F.when(needs_id, F.col("target"))
    )
    return numbered.withColumn(
        "new_id",
        F.when(F.col("new_id").isNotNull(), F.coalesce(new_id, overflow_error)),
    )


def get_inserted_rows(
    resolved: DataFrame, targets: Iterable[str]
) -> dict[str, DataFrame]:
    """Return the rows that the resolved calls insert into each target table."""
    inserted = resolved.where(F.col("status") == INSERTED)
    return {
        target: inserted.where(F.col("target") == target).select(
            *STORED_TABLES[target].columns
        )
        for target in targets
    }


def create(
    calls: DataFrame, targets: Iterable[str], max_ids: Mapping[str, int]
) -> DataFrame:
    """Resolve insert-only calls to ``already_saved``, ``missing_value`` or ``inserted``.

    In the result, ``id`` is a new id above the table's entry in ``max_ids``, or null if rejected.
    """
    targets = list(targets)
    status = (
        F.when(F.col("id").isNotNull(), ALREADY_SAVED)
        .when(is_complete(targets), INSERTED)
        .otherwise(MISSING_VALUE)
    )
    with_status = (
        calls.where(F.col("target").isin(targets))
        .withColumn("status", status)
        .drop("id")
    )
    return assign_ids(
        with_status, F.col("status") == INSERTED, max_ids
    ).withColumnRenamed("new_id", "id")


def flag_id_conflicts(records: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Mark valid records as ``id_taken`` if ``existing_ids`` or an earlier one has their id."""
    join_keys = ["target", "id"]
    is_valid = F.col("status") == VALID
    explicit_ids = records.where(is_valid & F.col("id").isNotNull())
    first_occurrences = explicit_ids.groupBy(*join_keys).agg(F.min("seq").alias("seq"))
    available_ids = lookup(
        first_occurrences, existing_ids, join_keys, "left_anti", spread_by=None
    )
    accepted = available_ids.select("seq", F.lit(True).alias("_wins"))
    has_conflict = is_valid & F.col("id").isNotNull() & F.col("_wins").isNull()
    return (
        records.join(accepted, "seq", "left")
        .withColumn("status", F.when(has_conflict, ID_TAKEN).otherwise(F.col("status")))
        .drop("_wins")
    )


def with_generated_ids(tables: Tables, records: DataFrame) -> DataFrame:
    """Add ``new_id`` to valid records without an id, above all stored and valid explicit ids."""
    is_valid = F.col("status") == VALID
    explicit_ids = records.where(is_valid).select("target", "id")
    max_ids = get_max_ids(
        get_stored_ids(tables, STORED_TABLES).unionByName(explicit_ids)
    )
    return assign_ids(records, is_valid & F.col("id").isNull(), max_ids)


def ingest(tables: Tables, records: DataFrame) -> DataFrame:
    """Resolve parsed records that may have an explicit id.

    Returns ``seq``, ``target``, ``status`` and ``id``, which is null unless the record is inserted.
    """
    record_keys = records.select("seq", "target", "status", "id")
    flagged = flag_id_conflicts(
        with_generated_ids(tables, record_keys), get_stored_ids(tables, STORED_TABLES)
    )
    is_valid = F.col("status") == VALID
    return flagged.select(
        "seq",
        "target",
        F.when(is_valid, INSERTED).otherwise(F.col("status")).alias("status"),
        F.when(is_valid, F.coalesce("id", "new_id")).alias("id"),
    )


def save(tables: Tables, calls: DataFrame, target: str) -> DataFrame:
    """Resolve save calls, which insert records without an id and overwrite records with one.

    The status is ``no_match`` if no record has the id at the time of the call, ``rejected`` if a
    required value is null, else ``inserted`` or ``updated``. An unknown id is never inserted.
    """
    has_required_values = is_complete([target])
    numbered = assign_ids(
        calls.withColumn("target", F.lit(target)),
        F.col("id").isNull() & has_required_values,
        get_max_stored_ids(tables, [target]),
    )
    inserts = numbered.where(F.col("new_id").isNotNull())
    known_ids = union_all(
        [
            tables[target].select("id"),
            inserts.select(F.col("new_id").alias("id"), F.col("seq").alias("_since")),
        ]
    ).withColumn("_held", F.lit(True))
    is_unmatched = F.col("_held").isNull() | (F.col("_since") > F.col("seq"))
    status = (
        F.when(F.col("id").isNotNull() & is_unmatched, NO_MATCH)
        .when(~has_required_values, REJECTED)
        .when(F.col("id").isNull(), INSERTED)
        .otherwise(UPDATED)
    )
    return lookup(numbered, known_ids, "id", "left", spread_by="seq").select(
        "seq",
        status.alias("status"),
        F.coalesce("new_id", "id").alias("id"),
        *STORED_TABLES[target].values,
    )


def filter_applied_writes(resolved: DataFrame) -> DataFrame:
    """Return the resolved calls that inserted or updated a record."""
    return resolved.where(F.col("status").isin(INSERTED, UPDATED))


def get_latest_saved_rows(resolved: DataFrame, target: str) -> DataFrame:
    """Return the latest version of each record written by the resolved save calls."""
    columns = STORED_TABLES[target].columns
    return latest_per_key(
        filter_applied_writes(resolved).select("seq", *columns), ["id"], "seq"
    ).drop("seq")


def with_old_values(tables: Tables, resolved: DataFrame, target: str) -> DataFrame:
    """Add ``old``, a struct of the record's values immediately before each update."""
    values = F.struct(*STORED_TABLES[target].values)
    writes = with_previous(
        filter_applied_writes(resolved), ["id"], "seq", values, "_previous"
    )
    stored = tables[target].select("id", values.alias("_stored"))
    joined = lookup(writes, stored, "id", "left", spread_by="seq", whole_texts=True)
    return union_all(
        [
            joined.select(
                *resolved.columns, F.coalesce("_previous", "_stored").alias("old")
            ),
            resolved.where(~F.col("status").isin(INSERTED, UPDATED)),
        ]
    )
