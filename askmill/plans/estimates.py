"""Sketch-based aggregations for metrics whose exact computation would need a large shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.forum import Forum
from askmill.operators.counts import count_by
from askmill.operators.frames import union_all
from askmill.operators.joins import hash_slot, select_ids_as
from askmill.sources.scratch import materialize_with_metrics

__all__ = ["approx_author_reach", "approx_most_liked", "approx_karma_quantiles"]


def approx_author_reach(
    spark: SparkSession, data_dir: str, precision: int = 13
) -> DataFrame:
    """Estimate how many distinct users liked, followed or replied to each author's questions.

    Builds a HyperLogLog sketch with 2^precision registers per question and merges the sketches by
    author, which avoids joining individual likes. The default has a standard error of about 1.2%.
    """
    forum = Forum.open(spark, data_dir)
    follows = forum.follows.withColumnRenamed("follower_id", "user_id")
    interactions = union_all(
        table.select("question_id", "user_id")
        for table in (forum.likes, follows, forum.replies)
    )
    sketches = interactions.groupBy(F.col("question_id").alias("id")).agg(
        F.hll_sketch_agg("user_id", precision).alias("visitors")
    )
    return (
        forum.questions.join(sketches, "id", "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("num_questions"),
            F.hll_sketch_estimate(F.hll_union_agg("visitors", True)).alias("reach"),
        )
    )


def approx_most_liked(
    spark: SparkSession, data_dir: str, one_in: int = 1000, counters: int = 2**16
) -> DataFrame:
    """Find heavy hitters: questions with at least 1/``one_in`` of all likes.

    The first pass hashes likes into ``counters`` buckets. A heavy hitter's bucket must itself meet
    the threshold, and at most ``one_in`` buckets can. The second pass counts only the questions in
    those buckets, so the long tail is never shuffled and the counts are exact.
    """
    bucket = hash_slot(["question_id"], counters)
    likes = Forum.open(spark, data_dir).likes.withColumn("slot", bucket)
    bucket_counts, metrics = materialize_with_metrics(
        count_by(likes, "slot", "est_likes"), total=F.sum("est_likes")
    )
    total_likes = F.lit(metrics["total"]).cast("bigint")
    is_frequent = F.col("est_likes") * one_in >= total_likes
    candidates = likes.join(
        F.broadcast(bucket_counts.where(is_frequent)), "slot", "left_semi"
    )
    counts = count_by(candidates, "question_id", "est_likes")
    return counts.where(is_frequent).withColumn("total_likes", total_likes)


def approx_karma_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate quantiles of average karma for authors that exist in ``users``.

    The relative rank error of each quantile is at most 1/``accuracy``.
    """
    forum = Forum.open(spark, data_dir)
    authors = forum.author_totals().join(
        select_ids_as(forum.users, "user_id"), "user_id"
    )
    probabilities = [percent / 100 for percent in percents]
    quantiles = F.percentile_approx("average_karma", probabilities, accuracy)
    summary = authors.agg(quantiles.alias("karma"), F.count("*").alias("num_authors"))
    quantile_rows = F.inline(
        F.arrays_zip(F.lit(list(percents)).alias("percent"), "karma")
    )
    return summary.select(quantile_rows, "num_authors")
