"""Find short benchmark items in long documents using size-partitioned MinHash search.

An item has leaked into a document if the document contains enough of its word shingles. MinHash
estimates Jaccard similarity, which is near zero for a short item and a long document regardless of
containment. Items are therefore partitioned by size, and each partition is probed with overlapping
windows of twice its maximum size. That bound converts the containment threshold into a similarity
that MinHash can detect (see Zhu et al., "LSH Ensemble", 2016). Matching signature slots are counted
across all windows of a document, so items quoted in scattered fragments are also found. Candidates
are verified by exact containment in the whole document, so there are no false positives.

Matching ignores case and punctuation. An item shorter than one shingle matches only a document
consisting of exactly those words. Items and documents that are null or have no words never match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.llm.arrays import HashIndex, RaggedArray, overlap, concat_ranges
from askmill.llm.batches import map_text, to_struct_array, sanitize_text
from askmill.llm.words import HASH_MULTIPLIER, TokenizedTexts
from askmill.operators.frames import union_all
from askmill.sources.scratch import materialize, materialize_with_metrics

NUM_HASHES = 128

# False negative rate for an item right at the threshold, however its shingles are scattered.
MISS_RATE = 1e-6

_MULTIPLIERS = (
    np.random.default_rng(0).integers(1 << 32, size=NUM_HASHES, dtype=np.uint32) | 1
)
_SLOTS = np.arange(NUM_HASHES, dtype=np.uint64) << np.uint64(32)
_SMALLEST_PARTITION = 4
_WINDOWS_PER_PROBE = 512
_LEAKS = "array<struct<item_id: bigint, containment: double>>"


@dataclass(frozen=True)
class ContainmentConfig:
    """Settings for benchmark leak detection.

    An item has leaked if a document contains at least a ``threshold`` fraction of its distinct
    ``width``-word shingles.

    The benchmark is broadcast in blocks whose index takes at most about ``index_bytes``, and the
    corpus is scanned once per block. The default fits about 30,000 items of a few sentences each.
    """

    width: int = 5
    threshold: float = 0.8
    index_bytes: int = 64 << 20


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    containment: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for each item leaked into a document.

    Duplicate documents are each reported, while items are deduplicated. Null ids are preserved and
    other columns are ignored. The corpus is not shuffled.
    """
    return union_all(
        docs.select("doc_id", F.inline(leaks))
        for leaks in _build_leak_columns(benchmark, containment)
    )


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    containment: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Drop the documents that ``find_leaks`` would report, preserving all columns."""
    for block, leaks in enumerate(_build_leak_columns(benchmark, containment)):
        # Materialize between blocks, or Spark would load all of them into one task at once.
        docs = (materialize(docs) if block else docs).where(F.size(leaks) == 0)
    return docs


def _build_leak_columns(
    benchmark: DataFrame, containment: ContainmentConfig
) -> Iterator[Column]:
    """Yield one column per benchmark block, listing its items found in the ``text`` column."""
    texts = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    # An item takes 12 bytes per signature hash and at most 4 bytes per byte of text.
    item_bytes = 12 * NUM_HASHES + 4 * F.octet_length("text").cast("bigint")
    items, metrics = materialize_with_metrics(texts.distinct(), bytes=F.sum(item_bytes))
    num_blocks = math.ceil((metrics["bytes"] or 1) / containment.index_bytes)
    for block in range(num_blocks):
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        )
        ids, texts = (
            column.combine_chunks() for column in block_items.toArrow().columns
        )
        yield map_text(
            items.sparkSession, ContainmentIndex(ids, texts, containment).leaks, _LEAKS
        )


class ContainmentIndex:
    """Shingle sets of benchmark items, with MinHash signatures partitioned by power-of-two size."""

    def __init__(self, ids: pa.Array, texts: pa.Array, containment: ContainmentConfig):
        self._ids, self._containment = ids, containment
        self._sets = TokenizedTexts.plain(texts).shingles(containment.width).distinct()
        sizes = self._sets.sizes
        upper_bounds = 2 ** np.ceil(
            np.log2(np.maximum(sizes, _SMALLEST_PARTITION))
        ).astype(int)
        self._partitions = {
            size: _SignaturePartition(
                self._sets,
                np.flatnonzero((upper_bounds == size) & (sizes > 0)),
                size,
                containment,
            )
            for size in set(upper_bounds[sizes > 0].tolist())
        }

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the leaked items and their containment scores for each text."""
        shingles = TokenizedTexts.plain(texts).shingles(self._containment.width)
        rows, items = self._candidates(shingles)
        unique_rows, positions = np.unique(rows, return_inverse=True)
        doc_sets = shingles.take(unique_rows).distinct()
        overlaps = [
            overlap(self._sets[item], doc_sets[pos])
            for item, pos in zip(items, positions)
        ]
        scores = np.array(overlaps) / self._sets.sizes[items]
        is_leak = scores >= self._containment.threshold
        matches = to_struct_array(
            item_id=self._ids.take(items[is_leak]), containment=scores[is_leak]
        )
        return RaggedArray.from_owners(matches, rows[is_leak], len(texts)).to_arrow()

    def _candidates(self, shingles: RaggedArray) -> np.ndarray:
        """Return the distinct (text, item) pairs with enough matching slots, sorted by text."""
        pairs = [np.zeros((2, 0), np.int64)]
        for stride, text_ids, signatures in _iter_window_signatures(
            shingles, sorted(self._partitions)
        ):
            pairs.extend(self._partitions[stride].probe(text_ids, signatures))
        return np.unique(np.hstack(pairs), axis=1)


class _SignaturePartition:
    """Signature index for items of up to ``size`` shingles, probed with windows of ``2 * size``."""

    def __init__(
        self,
        sets: RaggedArray,
        items: np.ndarray,
        size: int,
        containment: ContainmentConfig,
    ):
        item_sets = sets.take(items)
        hashes = _truncate_hashes(item_sets.values)
        minhashes = [
            np.minimum.reduceat(hashes * multiplier, item_sets.offsets[:-1])
            for multiplier in _MULTIPLIERS
        ]
        self._items = items
        self._index = HashIndex(_keys(np.stack(minhashes, axis=1)))
        min_overlap = containment.threshold * item_sets.sizes.min()
        # A slot matches if a shared shingle has the minimum hash in both the item and a window
        # containing it. In the worst case, that window contains no other shingle of the item.
        self._votes_needed = _votes_needed(
            min_overlap / (2 * size + item_sets.sizes.min() - 1)
        )

    def probe(
        self, text_ids: np.ndarray, signatures: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield (text, item) pairs with enough distinct matching slots across a text's windows."""
        num_slots = len(self._items) * NUM_HASHES
        carryover = np.zeros(0, np.int64)
        for start in range(0, len(text_ids), _WINDOWS_PER_PROBE):
            stop = min(start + _WINDOWS_PER_PROBE, len(text_ids))
            probes, keys = self._index.find(_keys(signatures[start:stop]))
            matches = np.union1d(
                carryover, text_ids[start + probes // NUM_HASHES] * num_slots + keys
            )
            pairs, votes = np.unique(matches // NUM_HASHES, return_counts=True)
            texts, item_idx = np.divmod(
                pairs[votes >= self._votes_needed], len(self._items)
            )
            yield np.stack([texts, self._items[item_idx]])
            # Only the last text can have more windows in the next batch.
            carryover = matches[matches >= text_ids[stop - 1] * num_slots]


def _iter_window_signatures(
    shingles: RaggedArray, strides: list[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each stride with the text index and signature of every window of ``2 * stride``.

    Shingles are hashed once. A window's signature is the element-wise minimum of two adjacent
    blocks, and every second window is reused as a block for the next stride.
    """
    if not strides:
        return
    stride = strides[0]
    counts = -(-shingles.sizes // stride)
    text_ids = np.repeat(np.arange(len(counts)), counts)
    block_idx = concat_ranges(0 * counts, counts)
    # Pad each text's last block with its last shingle, which does not affect the minimum.
    starts = shingles.offsets[text_ids] + block_idx * stride
    last_idx = shingles.offsets[text_ids + 1] - 1
    hashes = _truncate_hashes(shingles.values)[
        np.minimum(starts + np.arange(stride)[:, None], last_idx)
    ]
    blocks = np.array(
        [(hashes * multiplier).min(axis=0) for multiplier in _MULTIPLIERS]
    ).T.copy()
    while stride <= strides[-1]:
        next_idx = np.arange(len(block_idx)) + (np.roll(block_idx, -1) > 0)
        windows = np.minimum(blocks, blocks[next_idx])
        if stride in strides:
            yield stride, text_ids, windows
        is_even = block_idx % 2 == 0
        text_ids = text_ids[is_even]
        block_idx = block_idx[is_even] // 2
        blocks = windows[is_even]
        stride *= 2


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32)


def _keys(signatures: np.ndarray) -> np.ndarray:
    """Hash each (slot, value) pair of the signatures into a lookup key, in row-major order."""
    return ((signatures | _SLOTS) * HASH_MULTIPLIER).ravel()


def _votes_needed(similarity: float) -> int:
    """Return the highest slot-match threshold that stays within ``MISS_RATE`` at ``similarity``."""
    probabilities = [
        math.comb(NUM_HASHES, votes)
        * similarity**votes
        * (1 - similarity) ** (NUM_HASHES - votes)
        for votes in range(NUM_HASHES)
    ]
    return max(int(np.cumsum(probabilities).searchsorted(MISS_RATE)), 1)
