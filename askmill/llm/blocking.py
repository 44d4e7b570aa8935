"""Group shingle sets into blocks, one R-tree each, to distribute a similarity join across tasks.

A single tree over the corpus would not fit in one task, and trees over arbitrary shards would need
an all-pairs search. Prefix filtering avoids both: under any fixed shingle order, two sufficiently
similar sets share a prefix shingle (Chaudhuri, Ganti and Kaushik, 2006). Such sets are assigned to
a common block, so no matching pair is missed. Ordering rare shingles first keeps blocks small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from askmill.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges
from askmill.llm.batches import (
    pieces,
    prepare_workers,
    share,
    iter_text_chunks,
    sanitize_text,
)
from askmill.llm.rows import document_key
from askmill.llm.words import TokenizedTexts
from askmill.operators.joins import lookup
from askmill.sources.scratch import materialize

# Shingles are hashed into 2 ** 20 counters, which are split into stripes for aggregation.
_COUNTER_BITS, _STRIPES = 20, 1024
_COUNTER_SHIFT = np.uint64(64 - _COUNTER_BITS)

_COUNTS_SCHEMA = "stripe int, counts binary"
_PROFILE_SCHEMA = "doc_id bigint, key binary, digest binary, size bigint, spare bigint, head array<bigint>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "the width must be positive, the threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, to avoid rounding errors for pairs exactly at the boundary."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def shingles(self, texts: pa.Array) -> RaggedArray:
        return TokenizedTexts.split(pc.ascii_lower(texts)).shingles(self.width)

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for a match, which is also the smallest matching set size."""
        return -(-sizes * self.ratio.numerator // self.ratio.denominator)


def build_profiles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Materialize a profile per row, keyed by a unique ``row_id``, to replace its text in the join.

    A profile holds the row's ``doc_id`` and ``key``, and the ``digest``, ``size`` and ``head`` of its
    shingle set. ``head`` is the prefix of rarest shingles, up to ``spare`` of which can be pruned.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), document_key(), sanitize_text("text")
    )
    texts = texts.toDF("doc_id", "key", "text")
    ranks = share(
        docs.sparkSession, _compute_counter_ranks(texts.select("text"), similarity)
    )
    profiles = texts.mapInArrow(
        partial(_profile_batches, similarity, ranks), _PROFILE_SCHEMA
    )
    return materialize(profiles.withColumn("row_id", F.monotonically_increasing_id()))


def blocks(profiles: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Assign ``shingle_sets`` to blocks, returning ``block``, ``set_id`` and ``size`` per member.

    Sets sharing a prefix shingle go to one block, keyed by the id of the set with the highest
    ``typicality``. A near-duplicate cluster is thus compared once, not once per shared shingle.
    """
    prefix_shingles = profiles.select(
        F.col("row_id").alias("set_id"), F.explode("head").alias("shingle")
    )
    shared_shingles = materialize(
        prefix_shingles.groupBy("shingle").count().where("count > 1")
    )
    shingles_per_set = (
        lookup(
            prefix_shingles,
            shared_shingles,
            "shingle",
            spread_by="set_id",
            exploded=True,
        )
        .groupBy("set_id")
        .agg(F.collect_list(F.struct("count", "shingle")), F.sum("count"))
        .toDF("set_id", "shared", "typicality")
        .join(shingle_sets.select("set_id", "size", "spare").hint("merge"), "set_id")
    )
    # Hashed counters are noisy for rare shingles, so use these exact counts to prune the most frequent.
    num_to_keep = F.greatest(F.size("shared") - F.col("spare"), F.lit(0)).cast("int")
    shingle = F.explode(
        F.slice(F.sort_array("shared")["shingle"], 1, num_to_keep)
    ).alias("shingle")
    postings = materialize(
        shingles_per_set.select("set_id", "size", "typicality", shingle)
    )

    shingle_blocks = postings.groupBy("shingle").agg(
        F.max_by("set_id", F.struct("typicality", "set_id")).alias("block"),
        F.count("*").alias("holders"),
    )
    members = lookup(
        postings, shingle_blocks.where("holders > 1"), "shingle", spread_by="set_id"
    )
    return materialize(members.select("block", "set_id", "size").distinct())


def _compute_counter_ranks(
    texts: DataFrame, similarity: SimilarityConfig
) -> np.ndarray:
    """Return the rank of each counter by ascending shingle count."""
    prepare_workers(texts.sparkSession)
    partial_counts = texts.mapInArrow(
        partial(_count_shingles, similarity), _COUNTS_SCHEMA
    )
    counters = np.zeros((_STRIPES, (1 << _COUNTER_BITS) // _STRIPES), np.float32)
    for stripe, counts in (
        partial_counts.repartition("stripe").mapInArrow(_add, _COUNTS_SCHEMA).collect()
    ):
        counters[stripe] = np.frombuffer(counts, np.float32)
    return np.argsort(np.argsort(counters.ravel(), kind="stable")).astype(np.uint32)


def _count_shingles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counters = np.zeros(1 << _COUNTER_BITS, np.int64)
    for batch in batches:
        for texts in pieces(batch["text"]):
            np.add.at(
                counters,
                (similarity.shingles(texts).values >> _COUNTER_SHIFT).view(np.int64),
                1,
            )
    if counters.any():
        yield _serialize_stripes(dict(enumerate(counters.reshape(_STRIPES, -1))))


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for stripe, counts in zip(batch["stripe"].to_pylist(), batch["counts"]):
            partial_counts = np.frombuffer(counts.as_buffer(), np.float32).astype(
                np.float64
            )
            totals[stripe] = totals.get(stripe, 0) + partial_counts
    yield _serialize_stripes(totals)


def _serialize_stripes(counts_by_stripe: dict[int, np.ndarray]) -> pa.RecordBatch:
    serialized = pa.array(
        [counts.astype(np.float32).tobytes() for counts in counts_by_stripe.values()],
        pa.binary(),
    )
    return pa.record_batch(
        {"stripe": pa.array(counts_by_stripe, pa.int32()), "counts": serialized}
    )


def _profile_batches(
    similarity: SimilarityConfig,
    ranks: Broadcast[np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_chunks(batches):
        hashes = similarity.shingles(batch["text"])
        # Replace the counter index in the high bits with its rank so that rare shingles sort first.
        rank = ranks.value[(hashes.values >> _COUNTER_SHIFT).view(np.int64)].astype(
            np.uint64
        )
        low_bits = hashes.values & np.uint64((1 << _COUNTER_SHIFT) - 1)
        sets = hashes.with_values(rank << _COUNTER_SHIFT | low_bits).distinct()

        min_overlap = similarity.least_overlap(sets.sizes)
        prefix_lengths = np.minimum(
            sets.sizes - min_overlap + 1 + _prefix_slack(sets.sizes, similarity),
            sets.sizes,
        )
        prefixes = sets.values[concat_ranges(sets.offsets[:-1], prefix_lengths)].view(
            np.int64
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "key": batch["key"],
                "digest": pa.array(map(xxh3_128_digest, sets), pa.binary()),
                "size": sets.sizes,
                "spare": _prefix_slack(min_overlap, similarity),
                "head": RaggedArray(
                    prefixes, sizes_to_offsets(prefix_lengths)
                ).to_arrow(),
            }
        )


def _prefix_slack(sizes: np.ndarray, similarity: SimilarityConfig) -> np.ndarray:
    """Return the number of prefix shingles beyond the minimum. This is non-decreasing in set size.

    Two matching sets share more prefix shingles than the smaller set's slack. Each set can therefore
    prune the slack of its smallest possible match from the end of any secondary ordering.
    """
    target_slack = 4 + (sizes * (1 - similarity.threshold) / 4).astype(np.int64)
    return np.clip(similarity.least_overlap(sizes) - 1, 0, target_slack)
