"""Joins that resolve a relationship for many records at once.

Each result has ``source_id``, the id of the source record, followed by the columns of the
matching target records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.operators.joins import select_ids_as, lookup
from askmill.operators.sizes import fits_broadcast, materialize_for_size_estimate


def join_to_one(sources: DataFrame, foreign_key: str, targets: DataFrame) -> DataFrame:
    """Left join each source to the target its ``foreign_key`` references, keeping unmatched rows."""
    references = sources.select(
        F.col("id").alias("source_id"), F.col(foreign_key).alias("_target")
    )
    keyed_targets = targets.withColumn("_target", F.col("id"))
    joined = lookup(
        references,
        keyed_targets,
        "_target",
        "left",
        spread_by="source_id",
        whole_texts=True,
    )
    return joined.select("source_id", *targets.columns)


def join_to_many(sources: DataFrame, targets: DataFrame, foreign_key: str) -> DataFrame:
    """Return all targets whose ``foreign_key`` references a source."""
    joined = lookup(
        targets,
        select_ids_as(sources, foreign_key),
        foreign_key,
        spread_by="id",
        whole_texts=True,
    )
    return joined.select(F.col(foreign_key).alias("source_id"), *targets.columns)


def join_through(
    sources: DataFrame,
    edges: DataFrame,
    source_key: str,
    target_key: str,
    targets: DataFrame,
) -> DataFrame:
    """Join sources to targets through the ``source_key`` and ``target_key`` columns of ``edges``.

    Duplicate edges produce duplicate rows. The id-only join runs first, so the wide target rows are
    never shuffled once per edge.
    """
    edge_keys = edges.select(
        F.col("id").alias("_edge"),
        F.col(source_key).alias("source_id"),
        F.col(target_key).alias("id"),
    )
    source_ids = materialize_for_size_estimate(select_ids_as(sources, "source_id"))
    matched_edges = lookup(edge_keys, source_ids, "source_id", spread_by="_edge")
    if fits_broadcast(source_ids) and not fits_broadcast(targets):
        # Few sources usually match few edges, which can be broadcast to avoid shuffling targets.
        matched_edges = materialize_for_size_estimate(matched_edges)
    joined = lookup(
        matched_edges,
        targets,
        "id",
        spread_by="_edge",
        skew_of=edge_keys,
        whole_texts=True,
    )
    return joined.select("source_id", *targets.columns)
