"""An in-memory k-d tree, used to partition space into cells for Spark tasks and each cell into small leaves."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LEAF_SIZE = 96
# Prevents rounding errors from pruning a leaf that contains a point at exactly the search radius.
_RADIUS_MARGIN = 1 + 1e-9


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


class KdTree:
    """A k-d tree that splits nodes larger than ``leaf_size``, unless a child would be smaller than ``min_leaf_size``."""

    def __init__(self, points: np.ndarray, leaf_size: int, min_leaf_size: int):
        # Nodes are numbered breadth-first. Siblings are consecutive, and a left child index of 0 marks a leaf.
        nodes, queue = [], deque([points])
        while queue:
            node_points = queue.popleft()
            if len(node_points) > leaf_size and (
                split := _find_median_split(node_points, min_leaf_size)
            ):
                axis, threshold = split
                nodes.append((axis, threshold, len(nodes) + 1 + len(queue)))
                queue += [
                    node_points[node_points[:, axis] <= threshold],
                    node_points[node_points[:, axis] > threshold],
                ]
            else:
                nodes.append((0, 0.0, 0))
        self._axes, self._cuts, self._first_sides = map(np.array, zip(*nodes))

    def locate(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the leaf containing each point and the point's distance to that leaf's boundary."""
        nodes = np.zeros(len(points), np.int32)
        boundary_distances = np.full(len(points), np.inf)
        while len(rows := np.flatnonzero(self._first_sides[nodes])):
            current_nodes = nodes[rows]
            offsets = (
                points[rows, self._axes[current_nodes]] - self._cuts[current_nodes]
            )
            boundary_distances[rows] = np.minimum(
                boundary_distances[rows], np.abs(offsets)
            )
            nodes[rows] = self._first_sides[current_nodes] + (offsets > 0)
        return nodes, boundary_distances

    def reach(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf in range, with the row indices of the ``points`` whose search radius overlaps its region."""
        squared_radii = (radii * _RADIUS_MARGIN) ** 2
        stack = (
            [(0, np.arange(len(points)), np.zeros(points.shape))] if len(points) else []
        )
        while stack:
            node, rows, squared_gaps = stack.pop()
            if not (left_child := int(self._first_sides[node])):
                yield node, rows
                continue
            axis = self._axes[node]
            offsets = points[rows, axis] - self._cuts[node]
            for child, signed_distances in (
                (left_child, offsets),
                (left_child + 1, -offsets),
            ):
                child_gaps = squared_gaps.copy()
                child_gaps[:, axis] = np.maximum(
                    child_gaps[:, axis], np.maximum(signed_distances, 0) ** 2
                )
                if (in_range := child_gaps.sum(axis=1) <= squared_radii[rows]).any():
                    stack.append((child, rows[in_range], child_gaps[in_range]))


def _find_median_split(
    points: np.ndarray, min_leaf_size: int
) -> tuple[int, float] | None:
    """Return ``(axis, threshold)`` at the median of the widest axis that splits roughly evenly despite ties.

    Return ``None`` if no split leaves at least ``min_leaf_size`` points on each side.
    """
    size = len(points)
    ordered = np.sort(points, axis=0)
    smaller_child_sizes = np.minimum(np.arange(1, size), np.arange(size - 1, 0, -1))[
        :, None
    ] * (ordered[1:] > ordered[:-1])
    balance = smaller_child_sizes.max(axis=0)
    if balance.max() < min_leaf_size:
        return None
    spread = ordered[size - 1 - size // 10] - ordered[size // 10]
    axis = int(
        np.argmax(
            np.where(balance >= max(min_leaf_size, balance.max() // 2), spread, -1)
        )
    )
    return axis, float(ordered[smaller_child_sizes[:, axis].argmax(), axis])


def _rows_by_leaf(leaves: np.ndarray) -> dict[int, np.ndarray]:
    unique_leaves, counts = np.unique(leaves, return_counts=True)
    return dict(
        zip(
            unique_leaves.tolist(), np.split(np.argsort(leaves), np.cumsum(counts)[:-1])
        )
    )


def knn_search(
    ids: np.ndarray,
    points: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    radii: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and distances of each query's ``k`` nearest neighbours within its radius, excluding itself.

    Results are sorted by distance, then id. Missing neighbours are padded with an infinite distance.
    """
    tree = KdTree(points, _LEAF_SIZE, k + 1)
    leaf_rows = _rows_by_leaf(tree.locate(points)[0])
    query_leaves = tree.locate(queries)[0]
    best_ids = np.zeros((len(queries), k), np.int64)
    best_distances = np.full((len(queries), k), np.inf)

    def search_leaf(leaf: int, rows: np.ndarray) -> None:
        leaf_ids = ids[leaf_rows[leaf]]
        leaf_points = points[leaf_rows[leaf]]
        distances = np.sqrt(
            sum((q[:, None] - p) ** 2 for q, p in zip(queries[rows].T, leaf_points.T))
        )
        out_of_range = (
            distances > np.minimum(radii[rows], best_distances[rows, -1])[:, None]
        )
        distances[out_of_range | (query_ids[rows, None] == leaf_ids)] = np.inf
        has_candidates = np.isfinite(distances).any(axis=1)
        rows, distances = rows[has_candidates], distances[has_candidates]
        candidate_ids = np.hstack(
            [best_ids[rows], np.broadcast_to(leaf_ids, distances.shape)]
        )
        candidate_distances = np.hstack([best_distances[rows], distances])
        top_k = np.lexsort((candidate_ids, candidate_distances))[:, :k]
        best_ids[rows], best_distances[rows] = (
            np.take_along_axis(values, top_k, axis=1)
            for values in (candidate_ids, candidate_distances)
        )

    # Search each query's own leaf first, as that usually shrinks the radius enough to prune most other leaves.
    for leaf, rows in _rows_by_leaf(query_leaves).items():
        search_leaf(leaf, rows)
    for leaf, rows in tree.reach(queries, np.minimum(radii, best_distances[:, -1])):
        search_leaf(leaf, rows[query_leaves[rows] != leaf])
    return best_ids, best_distances
