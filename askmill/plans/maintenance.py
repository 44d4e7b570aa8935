"""Maintenance jobs that deduplicate, refresh or export the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.functions.sql_text import build_create_statement, build_insert_statement
from askmill.functions.text import text_key
from askmill.operators import writes
from askmill.operators.finders import first_matches
from askmill.operators.frames import union_all
from askmill.operators.joins import lookup
from askmill.operators.numbering import with_index
from askmill.plans import feeds, integrity, saves
from askmill.schema import FORUM_TABLES, SCHOOL_TABLES, STORED_TABLES
from askmill.session import get_shuffle_partitions
from askmill.sources.scratch import materialize
from askmill.sources.warehouse import Warehouse, open_output

__all__ = ["merge_reposted_questions", "database_refresh", "export_sql_scripts"]

REMOVED, MOVED = "removed", "moved"

# Child tables of questions, mapped to the user column to deduplicate on per question, if any.
_ATTACHED = {
    "replies": None,
    "question_follows": "follower_id",
    "question_likes": "user_id",
}

_SCRIPTS = {"forum": FORUM_TABLES, "school": SCHOOL_TABLES}

# Spark pads part file numbers to five digits, so only this many files sort correctly by name.
_MAX_FILES = 100_000


def merge_reposted_questions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge questions with the same author, title and body into the earliest one.

    Replies, follows and likes are reassigned to the surviving question, keeping only each user's
    first follow and like. All four tables are updated in one commit. Returns every row that was
    ``moved`` or ``removed``, with its old and new question ids.
    """
    warehouse = open_output(
        spark, data_dir, output_dir, reads=["questions", *_ATTACHED]
    )
    keys = ["user_id", "title", "body"]
    keyed = materialize(
        warehouse["questions"].withColumns({c: text_key(c) for c in keys[1:]})
    )
    survivors = (
        first_matches(keyed, keys)
        .where("num_matches > 1")
        .withColumnRenamed("id", "survivor")
    )
    matched = lookup(keyed, survivors, keys, spread_by="id")
    survivor_map = materialize(
        matched.select(F.col("id").alias("question_id"), "survivor")
    )

    reposts = survivor_map.where("question_id != survivor").withColumn(
        "id", F.col("question_id")
    )
    changes = {"questions": reposts.withColumn("action", F.lit(REMOVED))}
    tables = {"questions": warehouse["questions"].join(reposts, "id", "left_anti")}
    for name, user_col in _ATTACHED.items():
        changes[name] = materialize(
            _plan_merge_actions(warehouse[name], survivor_map, user_col)
        )
        tables[name] = (
            warehouse[name]
            .join(changes[name].drop("question_id"), "id", "left")
            .where(~F.col("action").eqNullSafe(REMOVED))
            .withColumn("question_id", F.coalesce("survivor", "question_id"))
            .select(*STORED_TABLES[name].columns)
        )
    warehouse.commit(replace=tables)
    return union_all(
        df.select(
            F.lit(name).alias("table_name"), "id", "action", "question_id", "survivor"
        )
        for name, df in changes.items()
    ).withColumnsRenamed(
        {"question_id": "old_question_id", "survivor": "new_question_id"}
    )


def _plan_merge_actions(
    table: DataFrame, survivor_map: DataFrame, user: str | None
) -> DataFrame:
    """Return the child rows that the merge moves or removes, each with its ``action``."""
    projected = table.select("id", "question_id", F.col(user or "id").alias("owner"))
    rows = materialize(lookup(projected, survivor_map, "question_id", spread_by="id"))
    deduped = first_matches(rows, ["survivor", "owner"]).select(
        "id", F.lit(MOVED).alias("action")
    )
    actions = rows.drop("owner").join(deduped, "id", "left").fillna({"action": REMOVED})
    return actions.where(
        (F.col("action") == REMOVED) | (F.col("question_id") != F.col("survivor"))
    )


def database_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the feed and both call logs to one copy of the tables, then remove orphaned rows.

    Each stage commits separately and is idempotent, so a rerun resumes an interrupted refresh.
    Rejected records and calls are logged in the stages' outcome tables. Returns every affected row
    with its ``origin`` and ``seq``, and whether it was ``overwritten`` or ``removed``.
    """
    input_tables = [*STORED_TABLES, "raw_records", "user_saves", "school_creates"]
    output_dir = open_output(spark, data_dir, output_dir, input_tables).path
    stages = [feeds.ingest_records, saves.user_save, saves.department_create]
    for stage in [*stages, saves.professor_create, integrity.prune_orphans]:
        stage(spark, data_dir, output_dir)

    warehouse = Warehouse(spark, output_dir)
    create_stage = F.when(F.col("target") == "professors", "professor_create")
    events = [
        warehouse["ingest_outcomes"].withColumn("stage", F.lit("ingest_records")),
        warehouse["user_save_outcomes"].withColumns(
            {"stage": F.lit("user_save"), "target": F.lit("users")}
        ),
        warehouse["school_create_outcomes"].withColumns(
            {
                "stage": create_stage.otherwise("department_create"),
                "id": F.col("new_id"),
            }
        ),
    ]
    for name in STORED_TABLES:
        quarantined = warehouse.get(f"quarantine/{name}", "id bigint").select("id")
        events.append(
            quarantined.withColumns({"target": F.lit(name), "status": F.lit(REMOVED)})
        )
    status = F.col("status")
    is_insert = F.col("status") == writes.INSERTED
    return (
        union_all(events)
        .where(status.isin(writes.INSERTED, writes.UPDATED, REMOVED))
        .groupBy(F.col("target").alias("table_name"), "id")
        .agg(
            F.coalesce(F.max(F.when(is_insert, F.col("stage"))), F.lit("stored")).alias(
                "origin"
            ),
            F.max(F.when(is_insert, F.col("seq"))).alias("seq"),
            F.bool_or(status == writes.UPDATED).alias("overwritten"),
            F.bool_or(status == REMOVED).alias("removed"),
        )
    )


def export_sql_scripts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write SQL scripts that rebuild the forum and school databases with the same ids.

    Each script is written to a new directory under ``<output_dir>/scripts/NAME``, and its part
    files must be run in filename order. The forum script drops its tables first. Returns every
    ``INSERT`` statement with its position in its script.
    """
    warehouse = open_output(spark, data_dir, output_dir, reads=STORED_TABLES)
    inserts = union_all(
        warehouse[name]
        .select(
            F.lit(name), "id", F.lit(script), F.lit(order), build_insert_statement(name)
        )
        .toDF("table_name", "id", "script", "table_order", "statement")
        for script, tables in _SCRIPTS.items()
        for order, name in enumerate(tables)
    )
    numbered = with_index(
        inserts, ["table_order", "id"], "position", series=F.col("script")
    )

    def build_script_lines(script: str) -> DataFrame:
        names = list(_SCRIPTS[script])
        drops = [
            f"DROP TABLE IF EXISTS {name};" for name in names[::-1] if script == "forum"
        ]
        ddl = "\n".join([*drops, *map(build_create_statement, names)])
        return (
            numbered.where(F.col("script") == script)
            .select("position", F.col("statement").alias("value"))
            .union(spark.range(0, 1, 1, 1).select("id", F.lit(ddl)))
            .repartitionByRange(
                min(get_shuffle_partitions(spark), _MAX_FILES), "position"
            )
            .sortWithinPartitions("position")
            .select("value")
        )

    warehouse.commit(
        export={f"scripts/{name}": build_script_lines(name) for name in _SCRIPTS}
    )
    return numbered.select("table_name", "id", "script", "position", "statement")
