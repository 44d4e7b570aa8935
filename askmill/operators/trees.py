"""Tree queries over parent-child rows, in log(depth) passes.

Each pass joins every unfinished path to the path that starts where it ends, doubling its length
(pointer jumping). No task holds an entire tree, and full ancestor lists are never built.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.functions.numbers import zero_if_null
from askmill.operators.counts import with_counts
from askmill.operators.frames import empty_frame, union_all
from askmill.operators.joins import lookup
from askmill.operators.numbering import with_running_total
from askmill.operators.sizes import fits_broadcast
from askmill.sources.scratch import materialize, materialize_with_metrics

# A path runs from ``id`` up to ``top_id`` and covers ``length`` nodes with a total ``weight``. It
# continues at ``next_id``; if that is null, ``broken`` marks whether it ended at a missing parent.
_PATH_COLUMNS = ("id", "top_id", "next_id", "length", "weight", "broken")

# Joins per pass once the paths can be broadcast, which makes a join cheaper than another pass.
_HOPS_WHEN_SMALL = 5


@dataclass(frozen=True)
class Level:
    """The paths extended in one pass. Column ``stop_k`` is the ancestor k strides up."""

    paths: DataFrame
    stride: int


@dataclass(frozen=True)
class Forest:
    """Ancestor paths for all nodes: single-node paths in ``start``, extended at each level."""

    start: DataFrame
    levels: list[Level]

    @classmethod
    def climb(cls, nodes: DataFrame, weight: Column | None = None) -> Forest:
        """Follow ``parent_id`` from every ``id`` until it is null or references a missing node."""
        start = materialize(
            nodes.select(
                "id",
                F.col("id").alias("top_id"),
                F.col("parent_id").alias("next_id"),
                F.lit(1).cast("bigint").alias("length"),
                (F.lit(0) if weight is None else weight).cast("bigint").alias("weight"),
                F.lit(False).alias("broken"),
            )
        )
        is_finished = F.col("next_id").isNull()
        levels = []
        paths = start
        continuations = start
        stride = 1
        while True:
            hops = (
                _HOPS_WHEN_SMALL
                if fits_broadcast(_key_by_next_id(continuations))
                else 1
            )
            paths, metrics = materialize_with_metrics(
                _extend_paths(paths.where(~is_finished), continuations, hops),
                unfinished=F.count_if(~is_finished),
                longest=F.max(F.when(is_finished, F.col("length")).otherwise(1)),
            )
            levels.append(Level(paths, stride))
            stride *= hops + 1
            # All paths shorter than the stride are now finished. A longer acyclic path would have
            # a subpath of every such length; otherwise only cycles and their descendants remain.
            if not metrics["unfinished"] or metrics["longest"] < stride - 1:
                return cls(start, levels)
            # A previously finished path is needed again only if this pass used it.
            used_paths = paths.select("first_used.*").where(
                F.col("id").isNotNull() & is_finished
            )
            continuations = paths.select(*_PATH_COLUMNS).unionByName(
                used_paths.distinct()
            )

    def tops(self) -> DataFrame:
        """Return ``top_id``, ``depth``, ``weight`` and ``broken`` for each node's finished path."""
        paths = union_all(
            [self.start, *[level.paths.select(*_PATH_COLUMNS) for level in self.levels]]
        )
        depth = (F.col("length") - 1).alias("depth")
        finished_paths = paths.where(F.col("next_id").isNull())
        return finished_paths.select("id", "top_id", depth, "weight", "broken")

    def subtrees(self) -> DataFrame:
        """Return ``num_descendants`` and ``height`` for each node with a finished path.

        Every distance decomposes uniquely into at most one jump per level. Propagating each node's
        totals to its ``stop_k`` ancestors level by level therefore reaches every ancestor once.
        """
        schema = "id bigint, num_descendants bigint, height bigint"
        partial_totals = empty_frame(self.start.sparkSession, schema)
        agg_exprs = [
            zero_if_null(F.sum("num_descendants")).alias("num_descendants"),
            zero_if_null(F.max("height")).alias("height"),
        ]
        # Process long strides first: few nodes have one, so few rows carry over to other levels.
        for level in reversed(self.levels):
            ancestor_cols = [
                name for name in level.paths.columns if name.startswith("stop_")
            ]
            destinations = F.posexplode(F.array("id", *ancestor_cols)).alias(
                "hop", "id"
            )
            partial_totals = (
                union_all([partial_totals, level.paths.select("id", *ancestor_cols)])
                .groupBy("id")
                .agg(*agg_exprs, *[F.max(name).alias(name) for name in ancestor_cols])
                .select(destinations, "num_descendants", "height")
                .select(
                    "id",
                    (F.col("num_descendants") + F.least("hop", F.lit(1))).alias(
                        "num_descendants"
                    ),
                    (
                        F.col("height") + F.col("hop").cast("bigint") * level.stride
                    ).alias("height"),
                )
                .where(F.col("id").isNotNull() & (F.col("num_descendants") > 0))
            )
        return with_counts(
            self.tops().select("id"), "id", partial_totals.groupBy("id").agg(*agg_exprs)
        )


def preorder(nodes: DataFrame, partition_col: str) -> DataFrame:
    """Return each node's preorder ``position`` and ``depth`` within its ``partition_col`` group.

    Siblings are ordered by id. ``parent_id`` must be null or reference a node in the same group.
    Nodes on or below a cycle are excluded. A node's offset from its parent is one plus the subtree
    sizes of its preceding siblings, so its position is the sum of the offsets along its path.
    """
    nodes = materialize(nodes.select("id", partition_col, "parent_id"))
    subtree_size = F.col("num_descendants") + 1
    siblings = nodes.join(Forest.climb(nodes).subtrees(), "id").select(
        "id",
        "parent_id",
        "num_descendants",
        F.col("parent_id").isNull().alias("is_top"),
        F.coalesce("parent_id", partition_col).alias("family"),
    )
    with_offsets = with_running_total(
        siblings, ["is_top", "family"], ["id"], subtree_size, "end"
    )
    paths = Forest.climb(with_offsets, weight=F.col("end") - subtree_size + 1).tops()
    return nodes.join(paths, "id").select(
        "id", partition_col, F.col("weight").alias("position"), "depth"
    )


def _key_by_next_id(continuations: DataFrame) -> DataFrame:
    return continuations.select(
        F.col("id").alias("next_id"), F.struct(*_PATH_COLUMNS).alias("rest")
    )


def _extend_paths(paths: DataFrame, continuations: DataFrame, hops: int) -> DataFrame:
    """Extend each path ``hops`` times with the continuation that starts at its ``next_id``."""
    next_paths = _key_by_next_id(continuations)
    path_updates = {
        "top_id": F.coalesce("rest.top_id", "top_id"),
        "next_id": F.col("rest.next_id"),
        "length": F.col("length") + zero_if_null("rest.length"),
        "weight": F.col("weight") + zero_if_null("rest.weight"),
        "broken": F.coalesce(
            "rest.broken", F.col("broken") | F.col("next_id").isNotNull()
        ),
    }
    paths = paths.select(*_PATH_COLUMNS)
    for hop in range(1, hops + 1):
        tracking_cols = {f"stop_{hop}": F.col("next_id")}
        if hop == 1:
            tracking_cols["first_used"] = F.col("rest")
        joined = lookup(paths, next_paths, "next_id", "left", spread_by="id")
        paths = joined.withColumns(path_updates | tracking_cols).drop("rest")
    return paths
