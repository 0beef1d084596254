"""An R-tree over the count vectors of a bounded number of sets, with a similarity join between two trees.

Two sets share at most ``min(a[g], b[g])`` shingles in group ``g``, so the sum of these minima bounds their overlap.
The same sum over the upper corners of two bounding boxes bounds the overlap of any two sets inside them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement, product

import numpy as np

from guestkeep.llm.batches import parent_indices

_LEAF_SIZE = 64
_FANOUT = 4


def is_similar(overlap, size, other_size, percent: int):
    """Check the Jaccard threshold ``100 * intersection >= percent * union`` using integer arithmetic."""
    return 100 * overlap >= percent * (size + other_size - overlap)


class CountTree:
    """An R-tree over the given ``rows`` of ``points``, bulk-loaded top-down by splitting on the widest axis or set size."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        self.rows, self.points = rows, points[rows]
        self.sizes, self.upper = self.points.sum(
            axis=1, dtype=np.int64
        ), self.points.max(axis=0)
        self.children = []
        if len(rows) > _LEAF_SIZE:
            sort_keys = max(
                self.points[:, np.ptp(self.points, axis=0).argmax()],
                self.sizes,
                key=np.ptp,
            )
            parts = np.array_split(
                rows[np.argsort(sort_keys)], min(_FANOUT, -(-len(rows) // _LEAF_SIZE))
            )
            self.children = [CountTree(points, part) for part in parts]

    def candidates(
        self, other: CountTree, percent: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row pairs, one row from each tree, that the overlap bound can't prune. A self-join yields each once."""
        max_overlap = min(
            np.minimum(self.upper, other.upper).sum(dtype=np.int64),
            self.sizes.max(),
            other.sizes.max(),
        )
        if not is_similar(max_overlap, self.sizes.min(), other.sizes.min(), percent):
            return
        if self.children or other.children:
            child_pairs = product(self.children or [self], other.children or [other])
            for left, right in (
                combinations_with_replacement(self.children, 2)
                if other is self
                else child_pairs
            ):
                yield from left.candidates(right, percent)
            return
        bounds = np.minimum(self.points[:, None], other.points).sum(
            axis=2, dtype=np.int64
        )
        is_candidate = is_similar(bounds, self.sizes[:, None], other.sizes, percent)
        left_indices, right_indices = np.nonzero(
            np.triu(is_candidate, 1) if other is self else is_candidate
        )
        if len(left_indices):
            yield self.rows[left_indices], other.rows[right_indices]


class OverlapCounter:
    """Computes exact intersection sizes using bitsets over the values that occur in more than one set."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        _, value_ids, frequencies = np.unique(
            values, return_inverse=True, return_counts=True
        )
        is_shared = frequencies[value_ids] > 1
        columns = (np.cumsum(frequencies > 1) - 1)[value_ids[is_shared]]
        self._bits = np.zeros((len(sizes), columns.max(initial=0) // 64 + 1), np.uint64)
        np.bitwise_or.at(
            self._bits,
            (parent_indices(sizes)[is_shared], columns // 64),
            1 << (columns % 64).astype(np.uint64),
        )

    def between(self, left_rows: np.ndarray, right_rows: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self._bits[left_rows] & self._bits[right_rows]).sum(
            axis=1, dtype=np.int64
        )
