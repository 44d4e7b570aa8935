"""Reporting jobs that join multiple tables into summaries, profiles, feeds and exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.forum import Forum
from askmill.functions.numbers import zero_if_null, ratio
from askmill.operators.counts import count_by, with_counts
from askmill.operators.joins import select_ids_as, lookup, filter_by_existing_parent
from askmill.operators.numbering import with_position
from askmill.operators.ranking import top_n_per_group
from askmill.school import School
from askmill.sources.scratch import materialize
from askmill.sources.warehouse import open_output

__all__ = [
    "question_summary",
    "user_profile",
    "unanswered_questions",
    "followed_reply_feed",
    "question_pages",
    "department_headcounts",
]


def question_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per question with its title, author and activity metrics."""
    forum = Forum.open(spark, data_dir)
    questions = forum.questions.select(
        F.col("id").alias("question_id"), "title", "user_id"
    )
    authors = forum.users.toDF("user_id", "author_fname", "author_lname")
    with_authors = lookup(
        questions, authors, "user_id", "left", spread_by="question_id", whole_texts=True
    ).drop("user_id")
    reply_stats = forum.replies.groupBy("question_id").agg(
        F.count("*").alias("num_replies"),
        F.count_distinct("user_id").alias("num_repliers"),
        F.max("id").alias("last_reply_id"),
    )
    return (
        with_counts(
            with_authors, "question_id", forum.like_counts(), forum.follow_counts()
        )
        .join(reply_stats, "question_id", "left")
        .withColumns(
            {name: zero_if_null(name) for name in ("num_replies", "num_repliers")}
        )
    )


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user with their activity counts, likes received and average karma.

    Follows and likes of unknown questions are excluded.
    """
    forum = Forum.open(spark, data_dir)
    follows = filter_by_existing_parent(forum.follows, "question_id", forum.questions)
    likes = filter_by_existing_parent(forum.likes, "question_id", forum.questions)
    likes_received = F.col("num_likes").alias("likes_received")
    profiles = with_counts(
        forum.users.withColumnRenamed("id", "user_id"),
        "user_id",
        forum.author_totals().select("user_id", "num_questions", likes_received),
        count_by(forum.replies, "user_id", "num_replies"),
        count_by(follows, "follower_id", "num_follows", key="user_id"),
        count_by(likes, "user_id", "likes_given"),
    )
    return profiles.select(
        "user_id",
        "fname",
        "lname",
        "num_questions",
        "num_replies",
        "num_follows",
        "likes_given",
        "likes_received",
        ratio("likes_received", "num_questions").alias("average_karma"),
    )


def unanswered_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unanswered questions with their follower and like counts.

    Replies from the question's own author do not count as answers.
    """
    forum = Forum.open(spark, data_dir)
    unanswered = forum.unanswered().select(
        F.col("id").alias("question_id"), "title", "user_id", "num_own_replies"
    )
    return with_counts(
        unanswered, "question_id", forum.follow_counts(), forum.like_counts()
    )


def followed_reply_feed(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the ``n`` latest replies, by id, across the questions each known user follows.

    A feed can only contain the ``n`` latest replies from each of the user's ``n`` most recently
    answered followed questions. Pruning to these avoids joining followers to all replies.
    """
    forum = Forum.open(spark, data_dir)
    replies = forum.replies.select(
        "id", "question_id", F.col("user_id").alias("author_id")
    )
    reply_list = F.collect_list(F.struct("id", "author_id")).alias("replies")
    latest_replies = (
        top_n_per_group(replies, ["question_id"], [F.desc("id")], n)
        .groupBy("question_id")
        .agg(F.max("id").alias("newest"), reply_list)
        .join(select_ids_as(forum.questions, "question_id"), "question_id")
    )
    follows = forum.follows.select(F.col("follower_id").alias("user_id"), "question_id")
    followed = lookup(
        follows.distinct(),
        latest_replies,
        "question_id",
        spread_by="user_id",
        skew_of=follows,
    )
    recently_answered = top_n_per_group(followed, ["user_id"], [F.desc("newest")], n)
    candidates = recently_answered.select("user_id", "question_id", F.inline("replies"))
    return (
        top_n_per_group(candidates, ["user_id"], [F.desc("id")], n)
        .join(select_ids_as(forum.users, "user_id"), "user_id")
        .select("user_id", "position", "id", "question_id", "author_id")
    )


def question_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    page_size: int = 50,
) -> DataFrame:
    """Export each question's replies as paginated, denormalized JSON documents.

    A page holds up to ``page_size`` replies in id order, with their authors' names. Pages are
    written as JSON Lines to a new directory under ``<output_dir>/question_pages``. A question
    without replies has one empty page.
    """
    warehouse = open_output(
        spark, data_dir, output_dir, reads=["questions", "replies", "users"]
    )
    forum = Forum(warehouse)

    def get_page(position_col: str) -> Column:
        return F.call_function("div", F.col(position_col) - 1, F.lit(page_size)) + 1

    # Number replies and join their authors before adding the bodies, to minimize shuffled data.
    numbered = with_position(
        forum.replies.drop("body"), ["question_id"], ["id"], "position"
    )
    paginated = materialize(numbered.withColumn("page", get_page("position")))
    authors = forum.users.withColumnRenamed("id", "user_id")
    reply_struct = F.struct("id", "reply_id", "fname", "lname", "body")
    page_replies = (
        lookup(paginated, authors, "user_id", "left", spread_by="id", whole_texts=True)
        .join(forum.replies.select("id", "body").hint("merge"), "id")
        .groupBy("question_id", "page")
        .agg(F.sort_array(F.collect_list(reply_struct)).alias("replies"))
    )

    titles = forum.questions.select(F.col("id").alias("question_id"), "title")
    reply_counts = count_by(forum.replies, "question_id", "num_replies")
    headers = titles.join(reply_counts, "question_id", "left").select(
        "question_id",
        F.coalesce(get_page("num_replies"), F.lit(1)).alias("num_pages"),
        "title",
    )
    later_pages = (
        paginated.where(F.col("page") > 1).select("question_id", "page").distinct()
    )
    multi_page_headers = headers.where(F.col("num_pages") > 1)
    page_headers = headers.withColumn("page", F.lit(1).cast("bigint")).unionByName(
        lookup(
            later_pages,
            multi_page_headers,
            "question_id",
            spread_by="page",
            whole_texts=True,
        )
    )

    replies = F.coalesce("replies", F.array()).alias("replies")
    pages = page_headers.join(
        page_replies.hint("merge"), ["question_id", "page"], "left"
    ).select("question_id", "page", "num_pages", "title", replies)
    warehouse.commit(export={"question_pages": pages})
    return warehouse["question_pages"]


def department_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the professors in each department, returning 0 for departments with none."""
    school = School.open(spark, data_dir)
    departments = school.departments.withColumnRenamed("id", "department_id")
    professor_counts = count_by(school.professors, "department_id", "num_professors")
    return with_counts(departments, "department_id", professor_counts)
