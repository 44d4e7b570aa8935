"""Jobs that process ``raw_records``, an unvalidated feed of JSON records for the seven tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.forum import Forum
from askmill.operators import writes
from askmill.operators.constraints import get_stored_ids
from askmill.operators.counts import add_counts, count_by
from askmill.operators.records import (
    UNKNOWN_TARGET,
    VALID,
    parse_records,
    parse_valid_records,
)
from askmill.schema import STORED_TABLES
from askmill.sources.scratch import materialize
from askmill.sources.warehouse import open_output, open_tables

__all__ = ["conform_records", "assign_ids", "ingest_records", "like_counts_merge"]

_REFUSED = "refused"


def conform_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed into one wide, typed DataFrame without enforcing constraints or storing it.

    Each record populates only its target table's columns; a malformed record leaves them all null.
    """
    records = parse_records(
        open_tables(spark, data_dir)["raw_records"].drop("sent_at").distinct()
    )
    return records.where(F.col("status") != UNKNOWN_TARGET).drop("attributes", "status")


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ids that ingestion would generate for valid records without an id."""
    tables = open_tables(spark, data_dir)
    valid_records = parse_records(tables["raw_records"]).where(F.col("status") == VALID)
    records = materialize(
        valid_records.select("seq", "target", "status", "id").distinct()
    )
    generated_ids = writes.with_generated_ids(tables, records).where(
        F.col("id").isNull()
    )
    return generated_ids.select("seq", "target", "new_id")


def ingest_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert every feed record that has all required values and an unused or null id.

    Returns the status and id of every record. Rejected records go to ``quarantine/raw_records``
    with their raw payload. Records processed by an earlier run into the same output are skipped.
    """
    warehouse = open_output(
        spark, data_dir, output_dir, reads=["raw_records", *STORED_TABLES]
    )
    raw = warehouse["raw_records"]
    incoming = parse_records(raw).select("seq", "target", "status", "id").distinct()
    outcomes = writes.ingest(
        warehouse, warehouse.pending(materialize(incoming), "ingest_outcomes")
    )
    routed_records = materialize(
        _with_payloads(outcomes, raw), partition_by="destination"
    )

    def select_partition(destination: str, columns: list[str]) -> DataFrame:
        return routed_records.where(F.col("destination") == destination).select(
            *columns
        )

    warehouse.commit(
        append={
            **{
                name: select_partition(name, table.columns)
                for name, table in STORED_TABLES.items()
            },
            "quarantine/raw_records": select_partition(
                _REFUSED, [*raw.columns, "status"]
            ),
            "ingest_outcomes": routed_records.select(*outcomes.columns),
        }
    )
    return warehouse["ingest_outcomes"]


def _with_payloads(outcomes: DataFrame, raw: DataFrame) -> DataFrame:
    """Add each outcome's ``destination`` and payload: parsed if inserted, raw if rejected.

    Payloads are shuffled only once, as deduplication leaves them partitioned by the join key.
    """
    statuses = outcomes.select("seq", "status", "id").toDF("seq", "verdict", "new_id")
    is_inserted = F.col("verdict") == writes.INSERTED
    records = parse_records(
        raw.dropDuplicates(["seq"]).hint("merge").join(statuses, "seq")
    )
    return records.withColumns(
        {
            "status": F.col("verdict"),
            "id": F.col("new_id"),
            "attributes": F.when(~is_inserted, F.col("attributes")),
            "destination": F.when(is_inserted, F.col("target")).otherwise(_REFUSED),
        }
    ).drop("verdict", "new_id")


def like_counts_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally upsert the feed's likes into ``like_counts``, avoiding a full recount.

    Stored likes are counted only on the first run. A like is skipped if its id is already stored
    or appeared earlier in the feed. ``merged_likes`` tracks processed records to prevent double
    counting.
    """
    warehouse = open_output(
        spark, data_dir, output_dir, reads=["question_likes", "raw_records"]
    )
    if "like_counts" not in warehouse:
        counts = (
            Forum(warehouse)
            .like_counts()
            .withColumn("added_likes", F.lit(0).cast("bigint"))
        )
        warehouse.commit(replace={"like_counts": counts})

    likes = parse_valid_records(warehouse["raw_records"], "question_likes")
    candidates = likes.select("seq", "target", "status", "id", "question_id").distinct()
    candidates = materialize(warehouse.pending(candidates, "merged_likes"))
    merged = warehouse.get("merged_likes", "seq bigint, target string, id bigint")
    used_ids = get_stored_ids(warehouse, ["question_likes"]).unionByName(
        merged.drop("seq").dropna()
    )
    checked_likes = writes.flag_id_conflicts(candidates, used_ids)
    is_new = F.col("status") == VALID
    new_counts = count_by(checked_likes.where(is_new), "question_id", "num_likes")
    increments = new_counts.withColumn("added_likes", F.col("num_likes"))
    processed_likes = checked_likes.select(
        "seq", "target", F.when(is_new, F.col("id")).alias("id")
    )
    warehouse.commit(
        upsert={
            "like_counts": add_counts(
                warehouse["like_counts"], increments, ["question_id"]
            )
        },
        append={"merged_likes": processed_likes},
    )

    outcome = (
        F.when(F.col("added_likes") == 0, "unchanged")
        .when(F.col("added_likes") == F.col("num_likes"), "inserted")
        .otherwise("updated")
    )
    return warehouse["like_counts"].withColumn("outcome", outcome)
