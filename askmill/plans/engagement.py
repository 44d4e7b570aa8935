"""Like counts, karma and rankings.

Every like and follow row is counted, including duplicates and rows from the question's author or
unknown users. Ties are broken by the lower id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.forum import Forum
from askmill.functions.numbers import descending_by_ratio, ratio
from askmill.functions.text import text_key
from askmill.operators.counts import count_by, with_counts
from askmill.operators.finders import first_matches
from askmill.operators.frames import union_all
from askmill.operators.joins import select_ids_as, lookup, filter_by_existing_parent
from askmill.operators.ranking import top_n, top_n_per_group
from askmill.sources.scratch import materialize

__all__ = [
    "question_num_likes",
    "user_average_karma",
    "most_followed_questions",
    "most_liked_questions",
    "question_like_ranking",
    "top_questions_per_author",
    "karma_leaderboard",
    "follow_like_overlap",
    "repeated_edges",
    "karma_audit",
    "duplicate_questions",
]


def question_num_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the like count for each question, or 0 if it has no likes."""
    forum = Forum.open(spark, data_dir)
    return forum.num_likes(forum.questions)


def user_average_karma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's average karma: likes received divided by questions asked.

    Karma is 0.0 for authors with no likes and null for users with no questions.
    """
    forum = Forum.open(spark, data_dir)
    return forum.average_karma()


def most_followed_questions(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the top ``n`` existing questions by follow count, excluding those with no follows."""
    return Forum.open(spark, data_dir).most_followed(n)


def most_liked_questions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` existing questions by like count, excluding those with no likes."""
    return Forum.open(spark, data_dir).most_liked(n)


def question_like_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all liked questions by like count, so that any page of the ranking can be served."""
    forum = Forum.open(spark, data_dir)
    question_ids = select_ids_as(forum.questions, "question_id")
    like_counts = forum.like_counts().join(question_ids, "question_id", "left_semi")
    return top_n(like_counts, [F.desc("num_likes"), "question_id"], None)


def top_questions_per_author(
    spark: SparkSession, data_dir: str, n: int = 3
) -> DataFrame:
    """Return the ``n`` most liked questions for each known author."""
    forum = Forum.open(spark, data_dir)
    questions = forum.questions.select(
        F.col("id").alias("question_id"), "title", "user_id"
    )
    liked_questions = questions.join(forum.like_counts(), "question_id")
    return (
        top_n_per_group(
            liked_questions, ["user_id"], [F.desc("num_likes"), "question_id"], n
        )
        .join(select_ids_as(forum.users, "user_id"), "user_id")
        .select("user_id", "position", "question_id", "title", "num_likes")
    )


def karma_leaderboard(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the top ``n`` known authors by karma, with their like and question counts."""
    forum = Forum.open(spark, data_dir)
    authors = forum.users.withColumnRenamed("id", "user_id").join(
        forum.author_totals(), "user_id"
    )
    order_by = [*descending_by_ratio("num_likes", "num_questions"), "user_id"]
    return top_n(authors, order_by, n).select("position", *authors.columns)


def follow_like_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each question's followers who also liked it.

    Counts distinct users, so duplicate rows do not affect the result.
    """
    forum = Forum.open(spark, data_dir)
    edges = _union_likes_and_follows(forum)
    user_flags = edges.groupBy("question_id", "user_id").agg(
        F.bool_or(F.col("table_name") == "question_follows").alias("follows"),
        F.bool_or(F.col("table_name") == "question_likes").alias("likes"),
    )
    counts = user_flags.groupBy("question_id").agg(
        F.count_if("follows").alias("distinct_followers"),
        F.count_if("likes").alias("distinct_likers"),
        F.count_if(F.col("follows") & F.col("likes")).alias("num_both"),
    )
    overlap = with_counts(
        select_ids_as(forum.questions, "question_id"), "question_id", counts
    )
    return overlap.withColumn("like_rate", ratio("num_both", "distinct_followers"))


def repeated_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate likes and follows per user and question, since they inflate the counts."""
    return (
        _union_likes_and_follows(Forum.open(spark, data_dir))
        .groupBy("table_name", "question_id", "user_id")
        .agg(
            F.count("*").alias("num_rows"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .where(F.col("num_rows") > 1)
    )


def karma_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each author's raw and earned karma to detect inflation.

    ``earned_likes`` counts each known user other than the author once per question, which excludes
    duplicates, self-likes and likes from unknown users.
    """
    forum = Forum.open(spark, data_dir)
    authors = forum.questions.select("id", "user_id").toDF("question_id", "author")
    likes = filter_by_existing_parent(forum.likes, "user_id", forum.users)
    earned_likes = (
        lookup(likes, authors, "question_id", spread_by="id", skew_of=forum.likes)
        .where(F.col("user_id") != F.col("author"))
        .drop("id")
        .distinct()
    )
    counts = count_by(earned_likes, "author", "earned_likes", key="user_id")
    audit = with_counts(forum.author_totals(), "user_id", counts)
    return audit.withColumn("earned_karma", ratio("earned_likes", "num_questions"))


def duplicate_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each duplicate question to its original, since duplicates split likes and replies.

    Title and body must both match. They are compared by compact keys to avoid shuffling the text.
    """
    questions = Forum.open(spark, data_dir).questions
    text_cols = ["title", "body"]
    keyed = materialize(
        questions.select("id", *[text_key(name).alias(name) for name in text_cols])
    )
    originals = first_matches(keyed, text_cols).toDF(
        *text_cols, "original_id", "num_postings"
    )
    return (
        lookup(
            keyed, originals.where(F.col("num_postings") > 1), text_cols, spread_by="id"
        )
        .where(F.col("id") != F.col("original_id"))
        .select(F.col("id").alias("question_id"), "original_id", "num_postings")
    )


def _union_likes_and_follows(forum: Forum) -> DataFrame:
    """Union likes and follows, recording each row's source in ``table_name``."""
    return union_all(
        forum.tables[name]
        .withColumnRenamed("follower_id", "user_id")
        .withColumn("table_name", F.lit(name))
        for name in ("question_likes", "question_follows")
    )
