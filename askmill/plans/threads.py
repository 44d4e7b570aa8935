"""Tree traversal jobs for reply threads of any depth. ``reply_id`` references the parent reply."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.forum import Forum
from askmill.operators.counts import count_by, with_counts
from askmill.operators.joins import lookup
from askmill.operators.trees import Forest, preorder

__all__ = ["reply_thread_roots", "reply_subtree_sizes", "reply_thread_order"]


def reply_thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reply's thread root, depth and thread status.

    The status is ``broken`` if the root references a missing parent, ``cyclic`` if there is no
    root, and ``rooted`` otherwise.
    """
    replies = Forum.open(spark, data_dir).replies
    status = (
        F.when(F.col("top_id").isNull(), "cyclic")
        .when(F.col("broken"), "broken")
        .otherwise("rooted")
    )
    paths = replies.select("id").join(_build_reply_forest(replies).tops(), "id", "left")
    return paths.select("id", status.alias("status"), "top_id", "depth")


def reply_subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reply's child count, descendant count and subtree height.

    Replies in a cycle and their descendants are excluded.
    """
    replies = Forum.open(spark, data_dir).replies
    child_counts = count_by(replies, "reply_id", "num_children", key="id")
    sizes = with_counts(_build_reply_forest(replies).subtrees(), "id", child_counts)
    return sizes.select("id", "num_children", "num_descendants", "height")


def reply_thread_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each question's replies in depth-first preorder for display.

    A reply whose parent is missing or belongs to another question is treated as a root.
    """
    replies = Forum.open(spark, data_dir).replies.select(
        "id", "question_id", "reply_id"
    )
    parents = replies.select(
        F.col("id").alias("reply_id"), "question_id", F.col("id").alias("parent_id")
    )
    nodes = lookup(
        replies, parents, ["reply_id", "question_id"], "left", spread_by="id"
    )
    return preorder(nodes, "question_id")


def _build_reply_forest(replies: DataFrame) -> Forest:
    return Forest.climb(replies.select("id", F.col("reply_id").alias("parent_id")))
