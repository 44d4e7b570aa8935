"""Streaming jobs that enrich incoming rows with lookup joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.functions.text import text_key
from askmill.functions.time import utc_hour
from askmill.operators import finders
from askmill.operators.joins import lookup
from askmill.sources.dataset import Dataset
from askmill.sources.scratch import materialize
from askmill.sources.warehouse import open_output
from askmill.streaming.runner import Changes, TriggerConfig, run

__all__ = ["stream_reply_parents", "stream_question_lookups"]

BY_ID = "question_by_id"
BY_TITLE = "question_by_title"

_REPLY_AUTHORS = "parent_id bigint, parent_user_id bigint"
_WAITING_REPLIES = "id bigint, question_id bigint, user_id bigint, parent_id bigint"
_REPLY_PARENTS = f"{_WAITING_REPLIES}, parent_user_id bigint"
_HOURLY_LOOKUPS = (
    "hour_start timestamp, finder string, num_calls bigint, num_found bigint"
)


def stream_reply_parents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Emit one row for reply notifications once both a reply and its parent have arrived.

    A stream-stream join would put all children of a popular reply in one skewed state partition.
    Instead, ``reply_authors`` stores every reply seen, sorted by id so that a batch can skip data
    outside its parent id range, and ``waiting_replies`` buffers those whose parent has not arrived.
    """
    warehouse = open_output(spark, data_dir, output_dir, reads=[])

    def join_parents(batch: DataFrame) -> Changes:
        batch_authors = batch.select("id", "user_id").toDF(
            "parent_id", "parent_user_id"
        )
        children = batch.where(F.col("parent_id").isNotNull())
        in_range = F.col("parent_id").between(
            *map(F.lit, batch.agg(F.min("parent_id"), F.max("parent_id")).first())
        )
        authors = (
            warehouse.get("reply_authors", _REPLY_AUTHORS)
            .where(in_range)
            .union(batch_authors)
        )
        pending = warehouse.get("waiting_replies", _WAITING_REPLIES)
        joined = materialize(
            lookup(
                children.unionByName(pending),
                authors,
                "parent_id",
                "left",
                spread_by="id",
            )
        ).select(*batch.columns, "parent_user_id")
        is_matched = F.col("parent_user_id").isNotNull()
        return {
            "append": {
                "reply_authors": batch_authors.sortWithinPartitions("parent_id"),
                "reply_parents": joined.where(is_matched),
            },
            "replace": {
                "waiting_replies": joined.where(~is_matched).drop("parent_user_id")
            },
        }

    replies = Dataset(spark, data_dir).stream("replies", pace.files_per_batch)
    reply_edges = replies.select(
        "id", "question_id", "user_id", F.col("reply_id").alias("parent_id")
    )
    run(reply_edges, warehouse, "reply_parents", join_parents, pace)
    return warehouse.get("reply_parents", _REPLY_PARENTS)


def stream_question_lookups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Resolve a stream of timestamped question lookups and track their hit rate per UTC hour.

    Writes each call and its matched id to ``question_lookups``, and counts to ``hourly_lookups``.
    """
    warehouse = open_output(spark, data_dir, output_dir, reads=["questions"])

    # The questions table is static, so build the id and title index once for all batches.
    questions = warehouse["questions"]
    titles = finders.first_matches(
        questions.withColumn("key", text_key("title")), ["key"]
    )
    by_id = questions.select(F.lit(BY_ID), F.col("id").cast("string"), "id")
    by_title = titles.select(F.lit(BY_TITLE), "key", "id")
    index = materialize(by_id.union(by_title).toDF("finder", "key", "id").distinct())

    def resolve_lookups(batch: DataFrame) -> Changes:
        requested_id = F.when(
            F.col("finder") == BY_ID, F.col("question_id").cast("string")
        )
        calls = batch.withColumn("key", requested_id.otherwise(text_key("title")))
        joined = lookup(calls, index, ["finder", "key"], "left", spread_by="call_id")
        results = materialize(joined.select("call_id", "called_at", "finder", "id"))
        increments = results.select(
            utc_hour("called_at").alias("hour_start"),
            "finder",
            F.lit(1).alias("num_calls"),
            F.col("id").isNotNull().cast("int").alias("num_found"),
        )
        hourly_counts = (
            warehouse.get("hourly_lookups", _HOURLY_LOOKUPS)
            .unionByName(increments)
            .groupBy("hour_start", "finder")
            .agg(
                F.sum("num_calls").alias("num_calls"),
                F.sum("num_found").alias("num_found"),
            )
        )
        return {
            "append": {"question_lookups": results},
            "replace": {"hourly_lookups": hourly_counts},
        }

    calls = (
        Dataset(spark, data_dir)
        .stream("finder_calls", pace.files_per_batch)
        .where(F.col("called_at").isNotNull() & F.col("finder").isin(BY_ID, BY_TITLE))
        .select("call_id", "called_at", "finder", "question_id", "title")
    )
    run(calls, warehouse, "question_lookups", resolve_lookups, pace, once_per="call_id")
    return warehouse.get("hourly_lookups", _HOURLY_LOOKUPS)
