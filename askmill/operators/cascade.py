"""Find the cascading deletes, at any depth, needed to restore referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.operators.joins import lookup
from askmill.operators.trees import Forest
from askmill.schema import STORED_TABLES, get_foreign_keys, group_by_dependency_level
from askmill.session import run_concurrently
from askmill.sources.dataset import Tables
from askmill.sources.scratch import materialize


def find_cascade_deletes(tables: Tables) -> dict[str, DataFrame]:
    """Return the ``id`` and ``direct`` flag of each row to delete, per table with foreign keys.

    A direct row references a parent that never existed; the others reference a deleted parent.
    Tables are processed in dependency order, parents first, so each is visited once.
    """
    deletes: dict[str, DataFrame] = {}

    def find_rows_to_delete(table_name: str) -> DataFrame:
        flagged = _flag_orphans(tables, table_name, deletes)
        for key in get_foreign_keys(table_name):
            if key.parent == table_name:
                flagged = _propagate_deletes(materialize(flagged), key.column)
        return materialize(flagged.where("doomed").select("id", "direct"))

    for level in group_by_dependency_level(filter(get_foreign_keys, STORED_TABLES)):
        deletes |= zip(
            level,
            run_concurrently(tables[level[0]].sparkSession, find_rows_to_delete, level),
        )
    return deletes


def _flag_orphans(
    tables: Tables, table_name: str, deletes: dict[str, DataFrame]
) -> DataFrame:
    """Flag rows ``direct`` if a parent is missing, and ``doomed`` if one is missing or deleted."""
    keys = get_foreign_keys(table_name)
    references = tables[table_name].select("id", *[key.column for key in keys])
    flagged = references.withColumns({"direct": F.lit(False), "doomed": F.lit(False)})
    for key in keys:
        parents = tables[key.parent].select("id", F.lit(False).alias("gone"))
        if key.parent in deletes:
            deleted_parents = deletes[key.parent].select(
                "id", F.lit(True).alias("gone")
            )
            parents = (
                parents.unionByName(deleted_parents)
                .groupBy("id")
                .agg(F.max("gone").alias("gone"))
            )
        parents = parents.withColumnRenamed("id", key.column)
        is_orphan = F.col(key.column).isNotNull() & F.col("gone").isNull()
        flags = {
            "direct": F.col("direct") | is_orphan,
            "doomed": F.col("doomed") | F.coalesce("gone", is_orphan),
        }
        joined = lookup(
            flagged, parents, key.column, "left", spread_by="id", skew_of=references
        )
        flagged = joined.withColumns(flags).drop("gone")
    return flagged


def _propagate_deletes(df: DataFrame, parent_column: str) -> DataFrame:
    """Cascade deletes to all descendants. Paths stop at a flagged row, breaking any cycle it is in."""
    nodes = df.withColumn("parent_id", F.when(~F.col("doomed"), F.col(parent_column)))
    paths = Forest.climb(nodes, weight=F.col("doomed")).tops()
    ids_to_delete = paths.where(F.col("weight") > 0).select(
        "id", F.lit(True).alias("doomed")
    )
    return df.drop("doomed").join(ids_to_delete, "id")
