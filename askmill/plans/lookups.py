"""Jobs that run the lookups logged in ``finder_calls``, batched by finder.

Strings must match exactly, null arguments match nothing, and unmatched calls return no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.functions.text import text_key, words
from askmill.operators import finders, text_search
from askmill.operators.frames import union_all
from askmill.operators.joins import lookup
from askmill.sources.scratch import materialize
from askmill.sources.warehouse import open_tables

__all__ = [
    "answer_finder_calls",
    "first_match",
    "user_by_id",
    "user_by_name",
    "question_by_id",
    "question_by_title",
    "follow_by_id",
    "reply_by_id",
    "like_by_id",
    "questions_by_user",
    "replies_by_user",
    "replies_by_question",
    "followers_for_question",
    "followed_questions_for_user",
    "likers_for_question",
    "liked_questions_for_user",
    "num_likes_for_question",
    "search_questions",
]


def answer_finder_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the results of each logged call, to identify empty and very large result sets.

    ``num_results`` is null for calls to an unknown finder.
    """
    tables = open_tables(spark, data_dir)
    return finders.count_results(tables, tables["finder_calls"])


def first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved id and match count for each name and title, to detect ambiguity."""
    tables = open_tables(spark, data_dir)
    matches = union_all(
        finders.first_matches(tables[finder.table], finder.columns).withColumn(
            "table_name", F.lit(finder.table)
        )
        for finder in finders.FINDERS.values()
        if finder.returns is finders.ResultKind.FIRST
    )
    return matches.select("table_name", "id", "fname", "lname", "title", "num_matches")


def user_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up a user by id for each call."""
    return _run_finder(spark, data_dir, "user_by_id")


def user_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up a user by first and last name for each call, breaking ties by lowest id."""
    return _run_finder(spark, data_dir, "user_by_name")


def question_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up a question by id for each call. Fails if a requested id matches multiple rows."""
    return _run_finder(spark, data_dir, "question_by_id")


def question_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up a question by title for each call, breaking ties by lowest id."""
    return _run_finder(spark, data_dir, "question_by_title")


def follow_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up a follow by id for each call."""
    return _run_finder(spark, data_dir, "follow_by_id")


def reply_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up a reply by id for each call. In the result, ``reply_id`` is the parent reply's id."""
    return _run_finder(spark, data_dir, "reply_by_id")


def like_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up a like by id for each call."""
    return _run_finder(spark, data_dir, "like_by_id")


def questions_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the questions written by the requested users."""
    return _run_finder(spark, data_dir, "questions_by_user")


def replies_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replies written by the requested users."""
    return _run_finder(spark, data_dir, "replies_by_user")


def replies_by_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all replies to the requested questions, with threads flattened."""
    return _run_finder(spark, data_dir, "replies_by_question")


def followers_for_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the followers of the requested questions, one row per follow."""
    return _run_finder(spark, data_dir, "followers_for_question")


def followed_questions_for_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the questions followed by the requested users, one row per follow."""
    return _run_finder(spark, data_dir, "followed_questions_for_user")


def likers_for_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who liked the requested questions, one row per like."""
    return _run_finder(spark, data_dir, "likers_for_question")


def liked_questions_for_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the questions liked by the requested users, one row per like."""
    return _run_finder(spark, data_dir, "liked_questions_for_user")


def num_likes_for_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the like count for each call's question, or 0 for an unknown question."""
    return _run_finder(spark, data_dir, "num_likes_for_question")


def search_questions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Run each title lookup as a full-text search and return the top ``n`` questions by relevance.

    Every term must appear in the title or body. Queries with the same terms are deduplicated.
    """
    tables = open_tables(spark, data_dir)
    calls = materialize(
        tables["finder_calls"]
        .where(F.col("finder") == "question_by_title")
        .select(
            "call_id", F.array_sort(F.array_distinct(words("title"))).alias("words")
        )
        .distinct()
        .withColumn("query", text_key(F.array_join("words", " ")))
    )
    documents = (
        tables["questions"].select("id", words("title", "body")).toDF("item", "words")
    )
    top_hits = text_search.search(documents, calls.drop("call_id").distinct(), n)
    hit = F.struct("position", F.col("item").alias("question_id"), "score")
    results = materialize(
        top_hits.groupBy("query").agg(F.collect_list(hit).alias("hits"))
    )
    return lookup(calls, results, "query", spread_by="call_id").select(
        "call_id", F.inline("hits")
    )


def _run_finder(spark: SparkSession, data_dir: str, finder: str) -> DataFrame:
    tables = open_tables(spark, data_dir)
    return finders.run_finder(tables, finder, tables["finder_calls"])
