"""Exact top-k inner product search with pivot-based pruning (Micó, Oncina, Vidal, 1994).

Each row is stored with its distances to a few dozen pivots. By the triangle inequality, the largest
difference between a row's and a query's pivot distances is a lower bound on their distance. Given
both norms, this yields an upper bound on their inner product. Candidates are evaluated in
descending order of that bound, until no remaining bound reaches the k-th best score.

Pruning efficiency depends on the data: it skips most of the work for clustered vectors, and none
for uniformly distributed high-dimensional vectors. The result is exact either way.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from askmill.llm.arrays import RaggedArray
from askmill.llm.batches import share
from askmill.operators.ranking import top_n_per_group
from askmill.sources.scratch import materialize_with_metrics

# Relative tolerance that widens the bounds to allow for distances being stored as float32.
_ROUNDING_TOLERANCE = 1e-6

_INITIAL_BATCH_SIZE = 32

# Numeric dtypes, fastest first, mapped to the magnitude below which integer sums are exact.
_EXACT_INTEGER_LIMITS = {
    np.float32: 2.0**24,
    np.float64: 2.0**53,
    np.int64: 2.0**63,
    object: np.inf,
}

_HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class SearchConfig:
    """Settings for pivot selection and task size.

    Up to ``pivots`` pivots are chosen from at most ``sample_rows`` rows. Each task searches a shard
    of about ``shard_rows`` rows for a block of about ``block_queries`` queries.
    """

    pivots: int = 32
    sample_rows: int = 2048
    shard_rows: int = 8192
    block_queries: int = 4096


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component; null if any is null, non-finite or too large."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    is_valid = F.forall(scaled, lambda x: x.isNotNull() & (F.abs(x) < 2.0**63))
    return F.when(is_valid, F.transform(scaled, lambda x: F.floor(x)))


def top_inner_products(
    rows: DataFrame, queries: DataFrame, k: int, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the top ``k`` rows per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Rows with
    the query's own id are excluded, and ties go to the smaller id. Rows with a null id, vector or
    component are dropped, and shorter vectors are zero-padded. Duplicate rows are separate
    candidates, while queries with the same id share one result list. A score that overflows
    64 bits raises an error.
    """
    rows = _filter_valid_vectors(rows)
    queries = _filter_valid_vectors(queries).distinct()
    sample = _sample_vectors(rows, config.sample_rows)
    pivots = share(rows.sparkSession, choose_pivots(sample, config.pivots))

    @F.arrow_udf("array<float>")
    def compute_pivot_distances(vectors: pa.Array) -> pa.Array:
        matrix = distances(_to_matrix(vectors), pivots.value)
        return RaggedArray(
            matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
        ).to_arrow()

    def materialize_vectors(
        df: DataFrame, rows_per_bucket: int
    ) -> tuple[DataFrame, int]:
        # The salt distributes even identical rows across buckets. Materializing keeps it stable.
        salt = F.xxhash64(F.monotonically_increasing_id())
        salted = df.withColumns(
            {"distances": compute_pivot_distances("vector"), "number": salt}
        )
        salted, metrics = materialize_with_metrics(salted, rows=F.count("*"))
        return salted, max(math.ceil(metrics["rows"] / rows_per_bucket), 1)

    rows, num_shards = materialize_vectors(rows, config.shard_rows)
    queries, num_blocks = materialize_vectors(queries, config.block_queries)
    tiles = _group_by_tile(rows, ("shard", num_shards), ("block", num_blocks)).cogroup(
        _group_by_tile(queries, ("block", num_blocks), ("shard", num_shards))
    )
    hits = tiles.applyInArrow(partial(_search_tile, k), _HIT_SCHEMA)
    top_k = top_n_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select(
        "query_id", F.col("position").cast("int").alias("rank"), "vec_id", "score"
    )


def choose_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting from the origin."""
    pivots = np.zeros((1, sample.shape[1]), sample.dtype)
    min_distances = distances(sample, pivots)[:, 0]
    while len(pivots) < max_pivots and min_distances.any():
        pivots = np.vstack([pivots, sample[min_distances.argmax()]])
        min_distances = np.minimum(min_distances, distances(sample, pivots[-1:])[:, 0])
    return pivots


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each vector to each pivot."""
    num_dims = min(vectors.shape[1], pivots.shape[1])
    products = vectors[:, :num_dims].astype(float) @ pivots[:, :num_dims].T.astype(
        float
    )
    squared_distances = (
        _squared_norms(vectors)[:, None] + _squared_norms(pivots) - 2 * products
    )
    return np.sqrt(np.maximum(squared_distances, 0)).astype(np.float32)


class PivotTable:
    """Pivot index for one shard. ``evaluated`` counts inner products computed across searches."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, pivot_distances: np.ndarray
    ):
        self._ids = ids
        self._table = pivot_distances.T.copy()
        self._gaps = np.empty_like(self._table)
        self._squares = _squared_norms(vectors)
        self._radius = pivot_distances.max(axis=1).astype(float)
        self._converted = cache(vectors.astype)
        self.evaluated = 0

    def search(
        self, query_id: int, query: np.ndarray, pivot_distances: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` rows, highest score first."""
        squared_norm_sums = self._squares + _squared_norms(query)
        diffs = np.subtract(self._table, pivot_distances[:, None], out=self._gaps)
        min_distances = np.abs(diffs, out=diffs).max(axis=0)
        min_distances = np.maximum(
            min_distances
            - _ROUNDING_TOLERANCE * (self._radius + pivot_distances.max()),
            0,
        )
        upper_bounds = (
            squared_norm_sums * (1 + _ROUNDING_TOLERANCE) - min_distances**2
        ) / 2
        order = np.argsort(-upper_bounds)
        order = order[self._ids[order] != query_id]
        # No partial sum of an inner product exceeds half the sum of the two squared norms.
        dtype = next(
            dtype
            for dtype, limit in _EXACT_INTEGER_LIMITS.items()
            if squared_norm_sums.max() < limit
        )
        vectors = self._converted(dtype)
        query = query.astype(dtype)

        ids = scores = np.zeros(0, np.int64)
        num_scored, threshold = 0, -np.inf
        while num_scored < len(order) and upper_bounds[order[num_scored]] >= threshold:
            batch = order[
                num_scored : num_scored + max(num_scored // 2, _INITIAL_BATCH_SIZE)
            ]
            num_scored += len(batch)
            batch_scores = np.einsum(
                "rd,d->r", vectors.take(batch, axis=0), query
            ).astype(np.int64)
            if not (qualifying := np.flatnonzero(batch_scores >= threshold)).size:
                continue
            ids = np.concatenate([ids, self._ids[batch[qualifying]]])
            scores = np.concatenate([scores, batch_scores[qualifying]])
            top_k = np.lexsort((ids, ~scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            threshold = scores[-1] if len(scores) == k else threshold
        self.evaluated += num_scored
        return ids, scores


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    rows = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return rows.where(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))


def _sample_vectors(rows: DataFrame, size: int) -> np.ndarray:
    """Sample up to ``size`` vectors, downsampling first so that not every task emits that many."""
    row_hash = F.xxhash64("vec_id", "vector")
    downsampled = rows.where(
        F.pmod(row_hash, F.lit(max(rows.count() // size, 1))) == 0
    ).distinct()
    return _to_matrix(downsampled.orderBy(row_hash).limit(size).toArrow()["vector"])


def _group_by_tile(
    df: DataFrame, bucket_by: tuple[str, int], replicate_by: tuple[str, int]
) -> GroupedData:
    """Bucket rows on one axis, replicate them across the other, and group by shard and block."""
    bucketed = df.withColumn(
        bucket_by[0], F.pmod("number", F.lit(bucket_by[1])).cast("int")
    )
    replicated = bucketed.withColumn(
        replicate_by[0], F.explode(F.sequence(F.lit(0), F.lit(replicate_by[1] - 1)))
    )
    return replicated.drop("number").groupBy("shard", "block")


def _search_tile(k: int, rows: pa.Table, queries: pa.Table) -> pa.Table:
    hits = [np.zeros((3, 0), np.int64)]
    if rows.num_rows and queries.num_rows and k > 0:
        columns = ["vec_id", "vector", "distances"]
        combined = pa.concat_tables([rows.select(columns), queries.select(columns)])
        arrays = [
            combined["vec_id"].to_numpy(),
            _to_matrix(combined["vector"]),
            _to_matrix(combined["distances"]),
        ]
        index = PivotTable(*(array[: rows.num_rows] for array in arrays))
        for query_id, query, pivot_distances in zip(
            *(array[rows.num_rows :] for array in arrays)
        ):
            ids, scores = index.search(query_id, query, pivot_distances, k)
            hits.append(np.stack([np.full_like(ids, query_id), ids, scores]))
    return pa.table(list(np.hstack(hits)), names=["query_id", "vec_id", "score"])


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = RaggedArray.from_arrow(list_array)
    matrix = np.zeros((len(rows), rows.sizes.max(initial=0)), rows.values.dtype)
    matrix[np.arange(matrix.shape[1]) < rows.sizes[:, None]] = rows.values
    return matrix


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=-1)
