"""Streaming like counts, karma and rankings.

Rows are pre-aggregated per question before any shuffle or join, so even a hot key takes only one
row of state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.functions.numbers import zero_if_null, ratio
from askmill.functions.time import utc_day
from askmill.operators.counts import add_counts
from askmill.operators.frames import empty_frame, union_all
from askmill.operators.joins import select_ids_as, lookup, filter_by_existing_parent
from askmill.operators.ranking import top_n, top_n_per_group
from askmill.operators.records import parse_valid_records
from askmill.sources.dataset import Dataset
from askmill.sources.scratch import materialize
from askmill.sources.warehouse import open_output
from askmill.streaming.runner import Changes, TriggerConfig, run

__all__ = [
    "stream_question_num_likes",
    "stream_user_karma",
    "stream_most_followed",
    "stream_daily_most_liked",
]

_CREDITED = "question_id bigint, credited_likes bigint"
_KARMA = "user_id bigint, num_questions bigint, num_likes bigint, average_karma double"
_MOST_FOLLOWED = (
    "position bigint, question_id bigint, title string, num_followers bigint"
)
_DAILY_LIKES = "day date, question_id bigint, num_likes bigint"
_DAILY_MOST_LIKED = "day date, position bigint, question_id bigint, num_likes bigint"


def stream_question_num_likes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain a running like count and the latest like id for each question.

    The first batch writes a row to ``live_like_counts`` for every question; later batches upsert
    only the rows that changed.
    """
    warehouse = open_output(spark, data_dir, output_dir, reads=["questions"])
    likes = Dataset(spark, data_dir).stream("question_likes", pace.files_per_batch)
    counts = likes.groupBy("question_id").agg(
        F.count("*").alias("num_likes"), F.max("id").alias("last_like_id")
    )
    questions = select_ids_as(warehouse["questions"], "question_id")

    def build_like_counts(updated_counts: DataFrame) -> DataFrame:
        join_type = "inner" if "live_like_counts" in warehouse else "left"
        return questions.join(updated_counts, "question_id", join_type).fillna(
            {"num_likes": 0}
        )

    def upsert_counts(updated_counts: DataFrame) -> Changes:
        return {"upsert": {"live_like_counts": build_like_counts(updated_counts)}}

    run(counts, warehouse, "question_num_likes", upsert_counts, pace)
    if "live_like_counts" not in warehouse:
        return build_like_counts(empty_frame(spark, counts.schema.toDDL()))
    return warehouse["live_like_counts"]


def stream_user_karma(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain user karma from the question and like streams.

    A like may arrive before its question, so the streaming state holds each question's like count
    and, once the question arrives, its author. ``credited_likes`` tracks the likes already counted
    in ``live_karma``, so each batch adds only the delta.
    """
    warehouse = open_output(spark, data_dir, output_dir, reads=[])
    source = Dataset(spark, data_dir)
    questions = source.stream("questions", pace.files_per_batch)
    likes = source.stream("question_likes", pace.files_per_batch)
    events = union_all(
        [
            questions.select(F.col("id").alias("question_id"), "user_id"),
            likes.select("question_id"),
        ]
    )
    counts = events.groupBy("question_id").agg(
        F.max("user_id").alias("user_id"),
        F.count_if(F.col("user_id").isNull()).alias("likes"),
    )

    def update_karma(updated_counts: DataFrame) -> Changes:
        credited_likes = warehouse.get("credited_likes", _CREDITED)
        increments = (
            lookup(
                updated_counts, credited_likes, "question_id", "left", spread_by=None
            )
            .groupBy("user_id")
            .agg(
                F.count_if(F.col("credited_likes").isNull()).alias("num_questions"),
                F.sum(F.col("likes") - zero_if_null("credited_likes")).alias(
                    "num_likes"
                ),
            )
        )
        totals = warehouse.get("live_karma", _KARMA).drop("average_karma")
        updated_totals = add_counts(totals, materialize(increments), ["user_id"])
        karma = updated_totals.withColumn(
            "average_karma", ratio("num_likes", "num_questions")
        )
        credited_updates = updated_counts.select(
            "question_id", F.col("likes").alias("credited_likes")
        )
        return {"upsert": {"credited_likes": credited_updates, "live_karma": karma}}

    run(
        counts.where(F.col("user_id").isNotNull()),
        warehouse,
        "user_karma",
        update_karma,
        pace,
    )
    return warehouse.get("live_karma", _KARMA)


def stream_most_followed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    n: int = 10,
) -> DataFrame:
    """Refresh the top ``n`` most-followed questions after every micro-batch.

    Counts never decrease, so only the previous top ``n`` and the updated questions need ranking.
    """
    warehouse = open_output(spark, data_dir, output_dir, reads=["questions"])
    follows = Dataset(spark, data_dir).stream("question_follows", pace.files_per_batch)
    counts = follows.groupBy("question_id").agg(F.count("*").alias("num_followers"))

    def update_ranking(updated_counts: DataFrame) -> Changes:
        previous_ranking = warehouse.get("live_most_followed", _MOST_FOLLOWED)
        titles = warehouse["questions"].select(
            F.col("id").alias("question_id"), "title"
        )
        order_by = [F.desc("num_followers"), "question_id"]
        candidates = (
            previous_ranking.unionByName(
                top_n(updated_counts.join(titles, "question_id"), order_by, n)
            )
            .groupBy("question_id", "title")
            .agg(F.max("num_followers").alias("num_followers"))
        )
        ranking = top_n(candidates, order_by, n).select(*previous_ranking.columns)
        return {"replace": {"live_most_followed": ranking}}

    run(counts, warehouse, "most_followed", update_ranking, pace)
    return warehouse.get("live_most_followed", _MOST_FOLLOWED)


def stream_daily_most_liked(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    n: int = 10,
) -> DataFrame:
    """Maintain the top ``n`` most-liked questions per UTC day from the raw feed.

    Likes are grouped by event time (``sent_at``), so a late like updates its original day's ranking.
    """
    warehouse = open_output(spark, data_dir, output_dir, reads=["questions"])
    raw_records = Dataset(spark, data_dir).stream("raw_records", pace.files_per_batch)
    timestamped = raw_records.where(F.col("sent_at").isNotNull())
    likes = parse_valid_records(timestamped, "question_likes").withColumn(
        "day", utc_day("sent_at")
    )
    key = ["day", "question_id"]

    def update_rankings(batch: DataFrame) -> Changes:
        increments = batch.groupBy(*key).agg(F.count("*").alias("num_likes"))
        counts = warehouse.get("daily_likes", _DAILY_LIKES)
        updated_counts = materialize(add_counts(counts, increments, key))
        valid_counts = filter_by_existing_parent(
            updated_counts, "question_id", warehouse["questions"], spread_by="day"
        )
        previous_rankings = warehouse.get("daily_most_liked", _DAILY_MOST_LIKED)
        candidates = (
            union_all([previous_rankings, valid_counts])
            .groupBy(*key)
            .agg(F.max("num_likes").alias("num_likes"))
        )
        rankings = top_n_per_group(
            candidates, ["day"], [F.desc("num_likes"), "question_id"], n
        )
        return {
            "upsert": {"daily_likes": updated_counts},
            "keys": {"daily_likes": key},
            "replace": {
                "daily_most_liked": rankings.select(*previous_rankings.columns)
            },
        }

    run(
        likes.select("seq", *key),
        warehouse,
        "daily_most_liked",
        update_rankings,
        pace,
        once_per="seq",
    )
    return warehouse.get("daily_most_liked", _DAILY_MOST_LIKED)
