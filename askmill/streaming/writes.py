"""Streaming jobs that write incoming requests and records to the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.operators import writes
from askmill.operators.constraints import is_complete
from askmill.operators.frames import latest_per_key
from askmill.operators.joins import lookup
from askmill.operators.records import VALID, parse_records
from askmill.schema import SCHOOL_TABLES, STORED_TABLES
from askmill.sources.dataset import Dataset
from askmill.sources.scratch import materialize
from askmill.sources.warehouse import open_output
from askmill.streaming.runner import Changes, TriggerConfig, run

__all__ = ["stream_user_save", "stream_school_create", "stream_record_validation"]

_USER_VERSIONS = "id bigint, last_seq bigint, inserted boolean"
_CREATE_OUTCOMES = "seq bigint, target string, status string, new_id bigint"
_VALIDATION_OUTCOMES = "seq bigint, target string, status string"


def stream_user_save(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert a stream of save requests into ``users``, handling out-of-order delivery.

    The request with the highest ``seq``, tracked in ``user_versions``, takes precedence. New ids
    depend on arrival order, so only users that existed before the stream can be renamed.
    Requests with a missing name are written to ``quarantine/user_saves``.
    """
    warehouse = open_output(spark, data_dir, output_dir, reads=["users"])
    max_ids = writes.get_max_stored_ids(warehouse, ["users"])

    def upsert_users(batch_df: DataFrame) -> Changes:
        requests_df = batch_df.withColumn("target", F.lit("users"))
        valid_df = requests_df.where(is_complete(["users"]))
        invalid_df = requests_df.where(~is_complete(["users"])).drop("target")
        with_ids_df = writes.assign_ids(
            valid_df.where(F.col("id").isNull()), F.lit(True), max_ids
        )
        inserts_df = with_ids_df.withColumns(
            {"id": F.col("new_id"), "inserted": F.lit(True)}
        )
        max_ids.update(writes.get_max_ids(inserts_df))

        latest_df = latest_per_key(
            valid_df.where(F.col("id").isNotNull()), ["id"], "seq"
        )
        versions_df = warehouse.get("user_versions", _USER_VERSIONS)
        should_update = ~F.col("inserted") & (F.col("seq") > F.col("last_seq"))
        updates_df = (
            lookup(latest_df, versions_df, "id", "left", spread_by=None)
            .where(F.col("last_seq").isNull() | should_update)
            .join(warehouse["users"].select("id"), "id")
            .withColumn("inserted", F.lit(False))
        )

        columns = ["id", "fname", "lname", F.col("seq").alias("last_seq"), "inserted"]
        upserts_df = materialize(
            inserts_df.select(*columns).unionByName(updates_df.select(*columns))
        )
        return {
            "upsert": {
                "users": upserts_df.select("id", "fname", "lname"),
                "user_versions": upserts_df.select("id", "last_seq", "inserted"),
            },
            "append": {"quarantine/user_saves": invalid_df},
        }

    stream_df = Dataset(spark, data_dir).stream("user_saves", pace.files_per_batch)
    run(stream_df, warehouse, "user_save", upsert_users, pace, once_per="seq")

    users_df = warehouse["users"].join(
        warehouse.get("user_versions", _USER_VERSIONS), "id", "left"
    )
    return users_df.select(
        F.when(F.col("inserted"), "inserted").otherwise("stored").alias("origin"),
        F.when(F.col("inserted"), F.col("last_seq"))
        .otherwise(F.col("id"))
        .alias("origin_key"),
        "id",
        "fname",
        "lname",
    )


def stream_school_create(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Process a stream of create requests idempotently: redelivery changes no rows or ids."""
    warehouse = open_output(spark, data_dir, output_dir, reads=SCHOOL_TABLES)
    max_ids = writes.get_max_stored_ids(warehouse, SCHOOL_TABLES)

    def create_records(batch_df: DataFrame) -> Changes:
        results_df = writes.create(batch_df, SCHOOL_TABLES, max_ids)
        max_ids.update(writes.get_max_ids(results_df))
        outcomes_df = results_df.select(
            "seq", "target", "status", F.col("id").alias("new_id")
        )
        inserts_by_table = writes.get_inserted_rows(results_df, SCHOOL_TABLES)
        return {"append": {**inserts_by_table, "streamed_create_outcomes": outcomes_df}}

    stream_df = Dataset(spark, data_dir).stream("school_creates", pace.files_per_batch)
    run(stream_df, warehouse, "school_create", create_records, pace, once_per="seq")
    return warehouse.get("streamed_create_outcomes", _CREATE_OUTCOMES)


def stream_record_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Validate the raw feed on ingestion so that consumers see only complete, typed records.

    Valid records go to ``valid/TARGET``. Invalid records go to ``quarantine/invalid_records`` with
    the rejection reason.
    """
    warehouse = open_output(spark, data_dir, output_dir, reads=[])

    def route_records(batch_df: DataFrame) -> Changes:
        records_df = materialize(parse_records(batch_df))
        is_valid = F.col("status") == VALID
        by_target = {
            name: records_df.where(is_valid & (records_df.target == name))
            for name in STORED_TABLES
        }
        valid_tables = {
            f"valid/{name}": df.select("seq", *STORED_TABLES[name].columns)
            for name, df in by_target.items()
        }
        invalid_df = records_df.where(~is_valid).select(*batch_df.columns, "status")
        return {
            "append": {
                **valid_tables,
                "quarantine/invalid_records": invalid_df,
                "validation_outcomes": records_df.select("seq", "target", "status"),
            }
        }

    stream_df = Dataset(spark, data_dir).stream("raw_records", pace.files_per_batch)
    run(stream_df, warehouse, "record_validation", route_records, pace, once_per="seq")
    return warehouse.get("validation_outcomes", _VALIDATION_OUTCOMES)
