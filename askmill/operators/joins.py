"""Many-to-one joins that handle skewed join keys.

Adaptive query execution (AQE) splits a skewed join only if both sides read directly from a shuffle,
which is not the case when one side is an aggregate. ``lookup`` handles skew without relying on AQE.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.operators.sizes import (
    estimate_size,
    fits_broadcast,
    has_underestimated_text,
    estimate_num_tasks,
)
from askmill.session import get_shuffle_partitions

SALT_COLUMN = "_salt"

# Hash slots per shuffle partition for counting keys. All lookup table rows in a hot slot are
# replicated, so more slots mean less replication: with 256, at most 1/25 of the table.
SLOTS_PER_PARTITION = 256

# A salt bucket holds 1/8 of an average partition, so several in one partition cause little skew.
SALT_BUCKETS_PER_PARTITION = 8

# Keys with fewer rows than this are not worth salting.
MIN_HOT_ROWS = 1000

FILTER_WORDS = 1 << 20

# Row counts and hot slots, keyed by the query plan's semantic hash and its input size.
_stats_cache: dict[tuple[int, int], dict[str, Any]] = {}
_MAX_STATS_CACHE_SIZE = 128


def hash_slot(keys: Sequence[Column | str], num_slots: int) -> Column:
    """Hash the key into one of ``num_slots`` slots. Null keys are also assigned a slot."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_slots))


@dataclass(frozen=True)
class Salting:
    """A salting plan for a join, holding the number of salt buckets for each hot key.

    ``pieces`` holds bucket counts only for slots larger than half an average partition. It
    therefore has at most two rows of two integers per shuffle partition, and is safe to broadcast.
    ``tasks`` is the number of tasks needed to process the rows.
    """

    keys: Sequence[str]
    slot: Column
    pieces: DataFrame | None
    tasks: int

    @classmethod
    def measure(cls, rows: DataFrame, keys: Sequence[str]) -> Salting:
        """Detect hot keys in one pass over the key columns, reusing cached statistics if any."""
        spark = rows.sparkSession
        num_partitions = get_shuffle_partitions(spark)
        # Equal keys of different types hash differently, so cast both sides to the same types.
        typed_keys = [F.col(key).try_cast(rows.schema[key].dataType) for key in keys]
        slot = hash_slot(typed_keys, SLOTS_PER_PARTITION * num_partitions)
        counts = rows.groupBy(slot.alias("_slot")).count()
        rows_per_partition = counts.agg(F.sum("count") / num_partitions).scalar()
        num_buckets = F.ceil(
            F.col("count") * SALT_BUCKETS_PER_PARTITION / rows_per_partition
        ).alias("_pieces")
        is_hot = F.col("count") > F.greatest(
            rows_per_partition / 2, F.lit(MIN_HOT_ROWS)
        )
        slots = counts.select(
            "count", F.when(is_hot, F.struct("_slot", num_buckets)).alias("hot")
        )
        summary = slots.agg(
            F.sum("count").alias("rows"), F.collect_list("hot").alias("hot")
        )
        stats = _collect_cached(summary, estimate_size(rows))
        hot_entries = stats["hot"]
        hot_array = F.from_json(
            F.lit(json.dumps(hot_entries)), "array<struct<_slot: long, _pieces: long>>"
        )
        hot_slots = (
            spark.range(0, 1, 1, 1).select(F.inline(hot_array)) if hot_entries else None
        )
        return cls(keys, slot, hot_slots, estimate_num_tasks(spark, stats["rows"]))

    @property
    def join_keys(self) -> list[str]:
        """The join columns, including the salt column if there are hot keys."""
        return [*self.keys] if self.pieces is None else [*self.keys, SALT_COLUMN]

    def scatter(self, rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Assign each row to a salt bucket by hash, so task retries are deterministic."""
        return self._salted(rows, F.pmod(F.xxhash64(*spread_by), "_pieces"))

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        return self._salted(
            table, F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
        )

    def _salted(self, rows: DataFrame, salt: Column) -> DataFrame:
        if self.pieces is None:
            return rows
        return (
            rows.withColumn("_slot", self.slot)
            .join(F.broadcast(self.pieces), "_slot", "left")
            .fillna({"_pieces": 1})
            .select(*rows.columns, salt.alias(SALT_COLUMN))
        )


def _collect_cached(summary: DataFrame, input_bytes: int) -> dict[str, Any]:
    """Collect and cache the single row of ``summary``.

    A stale entry can leave a join skewed, but does not change its result.
    """
    cache_key = (summary.semanticHash(), input_bytes)
    if (stats := _stats_cache.get(cache_key)) is None:
        if len(_stats_cache) >= _MAX_STATS_CACHE_SIZE:
            _stats_cache.clear()
        stats = _stats_cache[cache_key] = summary.collect()[0].asDict(recursive=True)
    return stats


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | Sequence[str] | None,
    skew_of: DataFrame | None = None,
    exploded: bool = False,
    whole_texts: bool = False,
) -> DataFrame:
    """Compute ``rows.join(table, on, how)``, where only ``rows`` may have skewed keys.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. A side within the session's
    broadcast threshold is broadcast; otherwise hot keys are detected and salted, and the number of
    tasks scales with the row count.

    ``spread_by`` names the columns hashed into the salt, which should distinguish rows with the
    same key. Pass None if the keys are unique. If ``rows`` is expensive to recompute, pass a
    cheaper DataFrame with the same keys as ``skew_of`` to measure skew on instead.

    Spark can severely underestimate sizes, so ``exploded`` rows are never broadcast, and a side
    with full text columns (``whole_texts``) is broadcast only after its text size is checked.
    """
    keys = _to_column_list(on)
    rows_fit_broadcast = not exploded and fits_broadcast(rows)
    broadcast_left = (
        rows_fit_broadcast
        and how == "inner"
        and estimate_size(rows) <= estimate_size(table)
    )
    underestimated = whole_texts and has_underestimated_text(
        rows if broadcast_left else table
    )
    if broadcast_left and not underestimated:
        return F.broadcast(rows).join(table, keys)
    if fits_broadcast(table) and not underestimated:
        return rows.join(F.broadcast(table), keys, how)
    if rows_fit_broadcast and not underestimated:
        # Spark cannot broadcast the preserved side, so prefilter the table to avoid a full shuffle.
        return rows.join(table.join(rows.select(*keys), keys, "left_semi"), keys, how)
    if spread_by is not None:
        salting = Salting.measure(rows if skew_of is None else skew_of, keys)
        rows = salting.scatter(rows, _to_column_list(spread_by))
        table = salting.replicate(table)
        keys = salting.join_keys
        if salting.tasks > rows.sparkSession.sparkContext.defaultParallelism:
            return _join_in_tasks(rows, table, keys, how, salting.tasks).drop(
                SALT_COLUMN
            )
    # The merge hint stops Spark from auto-broadcasting a side whose size it underestimates.
    return (
        (rows.hint("merge") if exploded or underestimated else rows)
        .join(table, keys, how)
        .drop(SALT_COLUMN)
    )


def _join_in_tasks(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, num_tasks: int
) -> DataFrame:
    rows, table = (side.repartition(num_tasks, *keys) for side in (rows, table))
    if how in ("inner", "left"):
        return rows.hint("merge").join(table, keys, how)
    # Rewrite semi and anti joins, which Spark would otherwise push below the repartition.
    if how == "left_semi":
        return rows.hint("merge").join(table.select(*keys).distinct(), keys)
    joined = rows.hint("merge").join(
        table.select(*keys, F.lit(True).alias("_found")), keys, "left"
    )
    return joined.where(F.col("_found").isNull()).drop("_found")


@contextmanager
def repeated_lookup(
    rows: DataFrame, on: str | Sequence[str], *, spread_by: str | Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins ``rows`` with a given table, for iterative algorithms.

    No table may be larger than ``rows``, so one size check determines whether all can be broadcast.
    If not, ``rows`` is salted, partitioned and sorted. Either way it is cached and never shuffled
    again. Materialize the final result before exiting the context.
    """
    keys, spread_columns, can_broadcast = (
        _to_column_list(on),
        _to_column_list(spread_by),
        fits_broadcast(rows),
    )
    if can_broadcast:
        partitioned = rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *spread_columns
        )
    else:
        salting = Salting.measure(rows, keys)
        keys, num_tasks = salting.join_keys, salting.tasks
        partitioned = (
            salting.scatter(rows, spread_columns)
            .repartition(num_tasks, *keys)
            .sortWithinPartitions(*keys)
        )

    def join(table: DataFrame) -> DataFrame:
        if can_broadcast:
            return partitioned.join(F.broadcast(table), keys)
        replicated = (
            salting.replicate(table).repartition(num_tasks, *keys).hint("merge")
        )
        return partitioned.join(replicated, keys).drop(SALT_COLUMN)

    partitioned.persist()
    try:
        # Spark uses a cached DataFrame's partitioning only after the cache is materialized.
        partitioned.count()
        yield join
    finally:
        partitioned.unpersist()


def bloom_filter_rows(
    rows: DataFrame, lookup_keys: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Filter ``rows`` with a Bloom filter built from ``lookup_keys``, without shuffling ``rows``.

    The filter holds at most ``FILTER_WORDS`` pairs of integers, so it is always safe to broadcast.
    All matching rows are kept. The false positive rate is 5% at ten million keys and grows beyond
    that. The key columns must have the same types on both sides.
    """
    key_hash = F.xxhash64(*_to_column_list(on))
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.shiftright(key_hash, shift).cast("int"),
        )
        for shift in (40, 46, 52)
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = lookup_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    probed = rows.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word"
    )
    return probed.where(F.col("_bits").bitwiseAND(bitmask) == bitmask).drop(
        "_word", "_bits"
    )


def select_ids_as(table: DataFrame, foreign_key: str) -> DataFrame:
    """Select the ``id`` column of ``table``, aliased as ``foreign_key``."""
    return table.select(F.col("id").alias(foreign_key))


def filter_by_existing_parent(
    rows: DataFrame,
    foreign_key: str,
    parents: DataFrame,
    *,
    spread_by: str | Sequence[str] = "id",
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Return the rows whose ``foreign_key`` matches an id in ``parents``."""
    parent_ids = select_ids_as(parents, foreign_key)
    return lookup(
        rows, parent_ids, foreign_key, "left_semi", spread_by=spread_by, skew_of=skew_of
    )


def _to_column_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)
