"""Exact Jaccard similarity join using an R-tree over the count vectors of sets.

Elements are hashed into buckets, and each set is represented by its vector of bucket counts. In
each bucket two sets share at most the smaller count, so the sum of the minima is an upper bound on
their overlap. Using a bounding box's upper corner, the same sum bounds every set in the box (see
Zhang et al., "An efficient framework for exact set similarity search using tree structure
indexes", 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from askmill.llm.arrays import RaggedArray, overlap

FANOUT = 8

_MIN_GROUP_BITS, _MAX_GROUP_BITS = 4, 11


class CountTree:
    """A packed R-tree. The children of node ``i`` start at ``i * FANOUT`` in the next level."""

    def __init__(self, sets: RaggedArray):
        self.points = _build_count_vectors(sets)
        self._order = _sort_into_leaves(self.points, np.arange(len(sets)))
        # The bound needs only the upper corner and the minimum set size of each bounding box.
        self._levels = [(self.points[self._order], sets.sizes[self._order])]
        while len(self._levels[0][0]) > FANOUT:
            corners, sizes = self._levels[0]
            starts = np.arange(0, len(sizes), FANOUT)
            boxes = (
                np.maximum.reduceat(corners, starts),
                np.minimum.reduceat(sizes, starts),
            )
            self._levels.insert(0, boxes)

    def search(
        self, point: np.ndarray, threshold: Fraction, mask: np.ndarray
    ) -> np.ndarray:
        """Return the rows in ``mask`` that may match ``point`` at ``threshold``, best first."""
        nodes = np.zeros(1, np.int64)
        query_size = point.sum()
        for depth, (corners, sizes) in enumerate(self._levels, 1):
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(sizes)]
            if depth == len(self._levels):
                nodes = nodes[mask[self._order[nodes]]]
            max_overlap = np.minimum(corners[nodes], point).sum(axis=1)
            min_union = query_size + np.maximum(sizes[nodes] - max_overlap, 0)
            margin = (
                max_overlap * threshold.denominator - min_union * threshold.numerator
            )
            nodes = nodes[margin >= 0]
            margin = margin[margin >= 0]
        return self._order[nodes[np.argsort(-margin)]]


def find_similar_set_pairs(
    sets: RaggedArray, threshold: Fraction, components: np.ndarray | None = None
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the row indices, overlap size and union size of each pair that meets ``threshold``.

    If ``components`` gives the current component label of each set, only pairs that connect two
    components are verified and reported. A near-duplicate cluster then costs one pair per member.
    """
    tree, rows = CountTree(sets), np.arange(len(sets))
    labels = rows if components is None else components.copy()
    for row in range(len(sets) - 1):
        mask = (rows > row) & (labels != labels[row])
        if not mask.any():
            continue
        for candidate in tree.search(tree.points[row], threshold, mask).tolist():
            if labels[candidate] == labels[row]:
                continue
            overlap_size = overlap(sets[row], sets[candidate])
            union_size = len(sets[row]) + len(sets[candidate]) - overlap_size
            if overlap_size * threshold.denominator >= union_size * threshold.numerator:
                yield row, candidate, overlap_size, union_size
                if components is not None:
                    labels[labels == labels[candidate]] = labels[row]


def _build_count_vectors(sets: RaggedArray) -> np.ndarray:
    """Count each set's elements per hash bucket.

    With about one element per bucket, differences rarely cancel out and the bound is tight.
    """
    bits = int(
        np.clip(int(sets.sizes.mean()).bit_length(), _MIN_GROUP_BITS, _MAX_GROUP_BITS)
    )
    buckets = (sets.values >> np.uint64(64 - bits)).astype(np.int64)
    counts = np.bincount(sets.owners << bits | buckets, minlength=len(sets) << bits)
    return counts.astype(np.int32).reshape(len(sets), -1)


def _sort_into_leaves(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the rows in leaf order.

    Rows are split recursively at node boundaries, along the dimension with the highest variance.
    """
    if len(rows) <= FANOUT:
        return rows
    rows = rows[
        np.argsort(points[rows, points[rows].var(axis=0).argmax()], kind="stable")
    ]
    rows_per_child = FANOUT
    while rows_per_child * FANOUT < len(rows):
        rows_per_child *= FANOUT
    split = max(len(rows) // 2 // rows_per_child, 1) * rows_per_child
    return np.concatenate(
        [
            _sort_into_leaves(points, rows[:split]),
            _sort_into_leaves(points, rows[split:]),
        ]
    )
