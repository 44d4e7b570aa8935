"""Jobs that resolve each relationship for all records of its source table.

``source_id`` identifies the source record. To-one relationships keep every source row, with nulls
when there is no match. To-many relationships return one row per related record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askmill.forum import Forum
from askmill.school import School

__all__ = [
    "user_authored_questions",
    "user_authored_replies",
    "user_followed_questions",
    "user_liked_questions",
    "question_author",
    "question_replies",
    "question_followers",
    "question_likers",
    "reply_author",
    "reply_question",
    "reply_parent",
    "reply_children",
    "department_professors",
]


def user_authored_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the questions authored by each user."""
    forum = Forum.open(spark, data_dir)
    return forum.authored_questions(forum.users)


def user_authored_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replies authored by each user."""
    forum = Forum.open(spark, data_dir)
    return forum.authored_replies(forum.users)


def user_followed_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the questions followed by each user, one row per follow."""
    forum = Forum.open(spark, data_dir)
    return forum.followed_questions(forum.users)


def user_liked_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the questions liked by each user, one row per like."""
    forum = Forum.open(spark, data_dir)
    return forum.liked_questions(forum.users)


def question_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the author of each question."""
    forum = Forum.open(spark, data_dir)
    return forum.author_of(forum.questions)


def question_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all replies to each question, with nested replies flattened."""
    forum = Forum.open(spark, data_dir)
    return forum.replies_to(forum.questions)


def question_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the followers of each question, one row per follow."""
    forum = Forum.open(spark, data_dir)
    return forum.followers_of(forum.questions)


def question_likers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who liked each question, one row per like."""
    forum = Forum.open(spark, data_dir)
    return forum.likers_of(forum.questions)


def reply_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the author of each reply."""
    forum = Forum.open(spark, data_dir)
    return forum.author_of(forum.replies)


def reply_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the question that each reply belongs to."""
    forum = Forum.open(spark, data_dir)
    return forum.question_of(forum.replies)


def reply_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parent of each reply."""
    forum = Forum.open(spark, data_dir)
    return forum.parent_of(forum.replies)


def reply_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct children of each reply."""
    forum = Forum.open(spark, data_dir)
    return forum.children_of(forum.replies)


def department_professors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the professors in each department."""
    school = School.open(spark, data_dir)
    return school.professors_of(school.departments)
