"""Connected components of the near-duplicate graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.llm.batches import prepare_workers
from askmill.operators.joins import lookup
from askmill.sources.scratch import materialize, materialize_with_metrics

LINKS_PER_TASK = 500_000


def label_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return the ``id`` and component ``label`` of every ``source`` and ``target`` node.

    The label is one id from the component. Each task contracts its locally connected nodes into the
    node with the lowest hash. The remaining links form a smaller graph, which is solved recursively.
    """
    prepare_workers(links.sparkSession)
    endpoints = links.select(
        F.least("source", "target"), F.greatest("source", "target")
    )
    distinct_links = (
        endpoints.toDF("source", "target").where("source != target").distinct()
    )
    links, metrics = materialize_with_metrics(distinct_links, count=F.count("*"))
    hashed = links.select(
        "source", "target", F.xxhash64("source"), F.xxhash64("target")
    )
    num_tasks = -(-metrics["count"] // links_per_task)
    partitioned = (
        hashed.repartition(num_tasks, "source", "target")
        if num_tasks > 1
        else hashed.coalesce(1)
    )
    local_labels = partitioned.mapInArrow(_merge_locally, "id bigint, label bigint")
    if num_tasks <= 1:
        return materialize(local_labels)

    lowest_hash_label = F.min_by("label", F.xxhash64("label")).alias("leader")
    leaders = materialize(local_labels.groupBy("id").agg(lowest_hash_label))
    relabeled = links
    for key_col, other_col in (("source", "target"), ("target", "source")):
        relabeled = lookup(
            relabeled,
            leaders.toDF(key_col, f"new_{key_col}"),
            key_col,
            spread_by=other_col,
            skew_of=links,
        )
    contracted_links = relabeled.select("new_source", "new_target").toDF(
        "source", "target"
    )
    leader_labels = label_components(contracted_links, links_per_task).toDF(
        "leader", "label"
    )
    joined = lookup(leaders, leader_labels, "leader", "left", spread_by="id")
    return materialize(
        joined.select("id", F.coalesce("label", "leader").alias("label"))
    )


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not links:
        return
    ids, hashes = np.hstack(links).reshape(2, -1)
    _, first_idx, endpoints = np.unique(hashes, return_index=True, return_inverse=True)
    nodes = ids[first_idx]
    parents = np.arange(len(first_idx))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
    yield pa.record_batch({"id": nodes, "label": nodes[parents]})
