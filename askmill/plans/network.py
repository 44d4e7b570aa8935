"""Graph analytics on the forum's users and questions, with replies and likes as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.forum import Forum
from askmill.operators.graphs import connected_components, pagerank
from askmill.operators.joins import lookup, filter_by_existing_parent
from askmill.operators.similarity import find_most_similar

__all__ = [
    "reply_interactions",
    "user_reply_groups",
    "user_influence",
    "related_questions",
]


def reply_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the replies between each pair of users, in each direction."""
    edges = _build_reply_edges(Forum.open(spark, data_dir))
    # Group by the unordered pair to count both directions without a self-join.
    pairs = edges.groupBy(
        F.least("source", "target").alias("low"),
        F.greatest("source", "target").alias("high"),
    ).agg(
        F.count_if(F.col("source") < F.col("target")).alias("up"),
        F.count_if(F.col("source") > F.col("target")).alias("down"),
    )
    output_columns = ("from_user_id", "to_user_id", "num_replies", "num_replies_back")
    directions = [
        F.struct(
            *[
                F.col(column).alias(name)
                for column, name in zip(columns, output_columns)
            ]
        )
        for columns in (("low", "high", "up", "down"), ("high", "low", "down", "up"))
    ]
    return pairs.select(F.inline(F.array(*directions))).where(F.col("num_replies") > 0)


def user_reply_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users by connected component of the reply graph."""
    forum = Forum.open(spark, data_dir)
    edges = _build_reply_edges(forum).select("source", "target").distinct()
    for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
        edges = filter_by_existing_parent(
            edges, endpoint, forum.users, spread_by=other_endpoint
        )
    return connected_components(forum.users, edges).withColumnRenamed("id", "user_id")


def user_influence(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score users with PageRank, so that likes from influential authors carry more weight.

    Each like is an edge from the liker to the question's author. Self-likes and unknown users are
    excluded.
    """
    forum = Forum.open(spark, data_dir)
    authors = filter_by_existing_parent(forum.questions, "user_id", forum.users).select(
        F.col("id").alias("question_id"), F.col("user_id").alias("target")
    )
    likes = lookup(forum.likes, authors, "question_id", spread_by="id").where(
        "user_id != target"
    )
    # Join on the liker last so that each user's edges stay co-located for counting.
    valid_likes = filter_by_existing_parent(
        likes, "user_id", forum.users, skew_of=forum.likes
    )
    edges = valid_likes.select(F.col("user_id").alias("source"), "target")
    return pagerank(forum.users, edges, iterations, damping).toDF(
        "user_id", "influence"
    )


def related_questions(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the ``n`` most similar questions for each question, based on shared likers.

    ``similarity`` is the Jaccard similarity of the two questions' sets of likers.
    """
    liked_pairs = (
        Forum.open(spark, data_dir).liked_pairs().select("question_id", "user_id")
    )
    related = find_most_similar(liked_pairs.toDF("item", "user"), n)
    return related.toDF(
        "question_id", "position", "related_id", "shared_likers", "similarity"
    )


def _build_reply_edges(forum: Forum) -> DataFrame:
    """Build one edge per reply, from its author (``source``) to the user replied to (``target``).

    The target is the author of the parent reply or, for a root reply, of the question. Self-replies
    are excluded.
    """

    def select_authors(posts: DataFrame, is_reply: bool) -> DataFrame:
        return posts.select(F.lit(is_reply), "id", "user_id").toDF(
            "nested", "post", "target"
        )

    replies = forum.replies.select(
        "id",
        F.col("user_id").alias("source"),
        F.col("reply_id").isNotNull().alias("nested"),
        F.coalesce("reply_id", "question_id").alias("post"),
    )
    posts = select_authors(forum.replies, True).unionByName(
        select_authors(forum.questions, False)
    )
    edges = lookup(replies, posts, ["nested", "post"], spread_by="id")
    return edges.where(F.col("source") != F.col("target"))
