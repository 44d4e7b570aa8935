"""PageRank and connected components over edges ``(source, target)`` between nodes ``(id)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.operators.frames import empty_frame, union_all
from askmill.operators.joins import bloom_filter_rows, lookup, repeated_lookup
from askmill.sources.scratch import materialize, materialize_with_metrics

# Checkpoint interval: limits how many iterations are recomputed after an executor failure.
_ITERATIONS_PER_STORE = 5

_SOURCE = ("source", "from_floor")
_TARGET = ("target", "to_floor")


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank ``score`` of every ``id``.

    Duplicate edges add weight, and dangling nodes distribute their score across all nodes.

    Each score is a shared baseline (the floor) plus a per-node residual. Most residuals are zero,
    so the state is sparse: it holds the remaining nodes and one extra row for the baseline. Each
    iteration then needs one join and one aggregation, with no total collected to the driver.
    """
    spark = nodes.sparkSession
    num_nodes = max(nodes.count(), 1)
    transitions = materialize(_build_transition_weights(edges, num_nodes, damping))
    reset = F.when(F.col("to_floor"), (1 - damping) / num_nodes).otherwise(0.0)
    value = F.sum(F.col("value") * F.col("factor")) + reset
    state = _floor_row(spark, 1 / num_nodes)
    with repeated_lookup(transitions, _SOURCE, spread_by=_TARGET) as join_transitions:
        for iteration in range(1, iterations + 1):
            state = (
                join_transitions(state)
                .groupBy(*_TARGET)
                .agg(value)
                .toDF(*_SOURCE, "value")
            )
            if iteration % _ITERATIONS_PER_STORE == 0 or iteration == iterations:
                state = materialize(state)

    baseline = state.where("from_floor").first()["value"]
    residuals = state.where(~F.col("from_floor")).select(
        F.col("source").alias("id"), "value"
    )
    score = (baseline + F.coalesce("value", F.lit(0.0))).alias("score")
    return nodes.select("id").join(residuals, "id", "left").select("id", score)


def _floor_row(spark: SparkSession, value: float) -> DataFrame:
    return (
        spark.range(0, 1, 1, 1)
        .select("id", F.lit(True), F.lit(value))
        .toDF(*_SOURCE, "value")
    )


def _build_transition_weights(
    edges: DataFrame, num_nodes: int, damping: float
) -> DataFrame:
    """Build the ``factor`` weights that map the residuals and baseline to their next values."""
    weighted = materialize(
        edges.groupBy("source", "target").agg(F.count("*").alias("weight"))
    )
    out_degrees, metrics = materialize_with_metrics(
        weighted.groupBy("source").agg(F.sum("weight").alias("given")),
        givers=F.count("*"),
    )
    factor = (damping * F.col("weight") / F.col("given")).alias("factor")
    links = lookup(weighted, out_degrees, "source", spread_by="target")
    in_weights = materialize(
        links.groupBy("target").agg(F.sum(factor)).toDF("source", "factor")
    )
    # Only sources with in-edges have a residual to propagate; other edges skip the second shuffle.
    internal_nodes = materialize(out_degrees.join(in_weights, "source", "left_semi"))
    candidate_edges = bloom_filter_rows(weighted, internal_nodes, "source")
    residual_edges = lookup(
        candidate_edges, internal_nodes, "source", spread_by="target", skew_of=weighted
    )
    dangling_nodes = in_weights.join(out_degrees, "source", "left_anti")
    dangling_weight = _floor_row(
        edges.sparkSession, damping * (1 - metrics["givers"] / num_nodes)
    )

    baseline = (F.lit(0), F.lit(True))
    source, target = ((endpoint, F.lit(False)) for endpoint in ("source", "target"))
    transitions = [
        # Edges propagate the source's residual, if any, and the baseline part of its score.
        residual_edges.select(*source, *target, factor),
        in_weights.select(*baseline, *source, "factor"),
        # Dangling nodes distribute both parts across all nodes, which raises the baseline.
        dangling_nodes.select(*source, *baseline, F.lit(damping / num_nodes)),
        dangling_weight.select(*baseline, *baseline, "value"),
    ]
    return union_all(df.toDF(*_SOURCE, *_TARGET, "factor") for df in transitions)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``id`` with its component's minimum id (``group_id``) and size (``group_size``).

    Each iteration merges every node into the lowest-hash node among itself and its neighbours.
    Choosing by hash rather than by id shrinks even a long path of increasing ids by a constant
    factor (based on randomised contraction; Bögeholz, Brand and Todor, 2020). The result does not
    depend on the hash.
    """
    leader_maps = []
    edges, num_edges = _simplify_edges(edges)
    while num_edges:
        leader_map = materialize(_choose_leaders(edges))
        leader_maps.append(leader_map)
        edges, num_edges = _simplify_edges(_contract_edges(edges, leader_map))

    # Propagate labels back through the contractions. A label is a component's last remaining node.
    labels = empty_frame(nodes.sparkSession, "id bigint, label bigint")
    for leader_map in reversed(leader_maps):
        leader_labels = labels.withColumnRenamed("id", "leader")
        joined = lookup(leader_map, leader_labels, "leader", "left", spread_by="id")
        labels = materialize(
            joined.select("id", F.coalesce("label", "leader").alias("label"))
        )

    components = labels.groupBy("label").agg(
        F.min("id").alias("group_id"), F.count("*").alias("group_size")
    )
    members = lookup(labels, components, "label", spread_by="id")
    return (
        nodes.select("id")
        .join(members, "id", "left")
        .select(
            "id",
            F.coalesce("group_id", "id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def _simplify_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Deduplicate undirected edges and drop self-loops. Return the edges and their count."""
    ordered = edges.select(F.least("source", "target"), F.greatest("source", "target"))
    simplified = (
        ordered.toDF("source", "target")
        .where(F.col("source") != F.col("target"))
        .distinct()
    )
    materialized, metrics = materialize_with_metrics(simplified, num_edges=F.count("*"))
    return materialized, metrics["num_edges"]


def _choose_leaders(edges: DataFrame) -> DataFrame:
    source_has_lower_hash = F.xxhash64("source") < F.xxhash64("target")
    leader = F.when(source_has_lower_hash, F.col("source")).otherwise(F.col("target"))
    return (
        edges.select(
            F.explode(F.array("source", "target")).alias("id"), leader.alias("leader")
        )
        .groupBy("id")
        .agg(F.min_by("leader", F.xxhash64("leader")).alias("leader"))
    )


def _contract_edges(edges: DataFrame, leader_map: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their leaders."""
    contracted = edges
    for endpoint, opposite in (("source", "target"), ("target", "source")):
        leaders = leader_map.toDF(endpoint, f"{endpoint}_leader")
        contracted = lookup(
            contracted, leaders, endpoint, spread_by=opposite, skew_of=edges
        )
    return contracted.select("source_leader", "target_leader").toDF("source", "target")
