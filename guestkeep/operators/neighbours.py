"""Exact k-nearest-neighbour (k-NN) search without a cross join.

1. A k-d tree built from a sample partitions the space into cells of roughly equal size, one per task.
2. The distance to a point's k-th neighbour in its own cell is an upper bound on the distance to its true neighbours.
3. Only the other cells within that radius are searched, and the nearest k of all candidates are kept.

Points with identical coordinates are capped at the first k + 1, because the rest can never be selected as neighbours.
This prevents duplicates from skewing a cell, however many there are.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guestkeep.functions.draws import KeyedRandom
from guestkeep.operators import kd_tree
from guestkeep.operators.joins import lookup_join
from guestkeep.operators.kd_tree import KdTree, to_list_array, to_matrix, knn_search
from guestkeep.sources.scratch import materialize

# Serialize the kd_tree module with the tasks, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(kd_tree)

CELL_ROWS = 50_000
# Small inputs are still partitioned into up to MIN_CELLS cells, as long as each gets MIN_CELL_ROWS rows.
MIN_CELLS = 16
MIN_CELL_ROWS = 500
# Together these limit the size of the collected sample and the broadcast tree. If that leaves cells with too many
# rows, they are salted into sub-partitions ("pieces"), and a query searches every sub-partition of a cell.
MAX_CELLS = 2**15
SAMPLE_PER_CELL = 32

# Points with equal search cost are split into this many buckets, to minimize overshooting exact_share.
_LOTS = 32
_NEIGHBOURS_SCHEMA = "neighbour_ids array<bigint>, distances array<double>"


def nearest_neighbours(
    points: DataFrame, k: int, exact_share: float = 1.0, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return ``id``, ``neighbour_rank``, ``neighbour_id`` and Euclidean ``distance`` for each point's k-NN.

    ``points`` must have a unique bigint ``id`` and an array<double> ``vector``. If it has a boolean ``is_asked``,
    only the flagged points are queried. A point is never its own neighbour, and ties are broken by the lower id.

    A neighbour is guaranteed exact if it is closer than the boundary of the point's cell, or if the point has had a
    cross-cell search. That search runs for only enough points to guarantee that ``exact_share`` of all rows are
    exact, prioritizing those that verify the most rows per cell searched. The other rows are approximate, though
    often correct.
    """
    is_query = F.col("is_asked") if "is_asked" in points.columns else F.lit(True)
    points = points.select("id", "vector", is_query.alias("is_asked"))
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    index_points = materialize(
        points.withColumn("copy_no", duplicate_rank).where(F.col("copy_no") <= k + 1)
    )
    size, max_duplicates = index_points.agg(
        F.count("*"), F.zeroifnull(F.max("copy_no"))
    ).collect()[0]

    pieces = size // (MAX_CELLS * cell_rows) + 1
    local_knn = materialize(
        _search_own_cell(
            index_points, _build_cell_tree(index_points, size, k, cell_rows), k, pieces
        )
    )
    local_knn = local_knn.withColumn(
        "travels",
        (F.size("visits") > 0) & _needs_exact_search(local_knn, k, exact_share),
    )
    candidates = _explode_neighbours(local_knn.where("travels")).union(
        _explode_neighbours(_visit_other_cells(local_knn, k, cell_rows, pieces))
    )
    distance_rank = F.row_number().over(
        Window.partitionBy("id").orderBy("distance", "neighbour_id")
    )
    top_k = candidates.withColumn("neighbour_rank", distance_rank).where(
        F.col("neighbour_rank") <= k
    )
    nearest = _explode_neighbours(local_knn.where("NOT travels")).union(top_k)
    return (
        nearest.unionByName(_duplicate_point_neighbours(points, index_points, k))
        if max_duplicates > k
        else nearest
    )


def _needs_exact_search(housed: DataFrame, k: int, exact_share: float) -> Column:
    """Return a predicate selecting the lowest-cost points that need a cross-cell search to reach ``exact_share``."""
    if exact_share >= 1:
        return F.lit(True)
    unverified_count = k - F.col("certain")
    cost_per_row = F.size("visits") / F.greatest(unverified_count, F.lit(1))
    bucket = F.floor(F.log2(1 + cost_per_row) * 16) * _LOTS + KeyedRandom(
        0, "id"
    ).index("lot", _LOTS)
    bucket_stats = sorted(
        housed.where("is_asked")
        .groupBy(bucket)
        .agg(F.sum(unverified_count), F.count("*") * k)
        .collect()
    )
    shortfall = sum(gain for _, gain, _ in bucket_stats) - math.floor(
        (1 - exact_share) * sum(rows for *_, rows in bucket_stats)
    )
    last_bucket = -1
    for bucket_id, gain, _ in bucket_stats:
        if shortfall > 0:
            last_bucket = bucket_id
            shortfall = shortfall - gain
    return bucket <= last_bucket


def _explode_neighbours(knn_results: DataFrame) -> DataFrame:
    """Explode the neighbour arrays into one row per neighbour, dropping entries with infinite distance."""
    pairs = knn_results.select(
        "id", F.posexplode(F.arrays_zip("neighbour_ids", "distances"))
    )
    return pairs.where(F.col("col.distances") < math.inf).selectExpr(
        "id",
        "pos + 1 AS neighbour_rank",
        "col.neighbour_ids AS neighbour_id",
        "col.distances AS distance",
    )


def _build_cell_tree(
    index_points: DataFrame, size: int, k: int, cell_rows: int
) -> KdTree:
    num_cells = min(
        max(math.ceil(size / cell_rows), min(MIN_CELLS, size // MIN_CELL_ROWS)),
        MAX_CELLS,
    )
    sample = np.empty((0, 0))
    if num_cells > 1:
        sampled_points = index_points.where(
            KeyedRandom(0, "id").uniform("cells") < num_cells * SAMPLE_PER_CELL / size
        )
        sample = to_matrix(sampled_points.select("vector").toArrow()["vector"])
    return KdTree(sample, SAMPLE_PER_CELL * 3 // 2, k + 1)


def _search_own_cell(
    index_points: DataFrame, tree: KdTree, k: int, pieces: int
) -> DataFrame:
    """Return each point's cell, local neighbours, count of guaranteed exact neighbours and cells left to search."""

    @F.arrow_udf("int")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.locate(to_matrix(vectors))[0])

    def search_cell(cell: pa.Table) -> pa.Table:
        ids = cell["id"].to_numpy()
        vectors = to_matrix(cell["vector"])
        is_query = cell["is_asked"].to_numpy()
        neighbour_ids = np.zeros((len(ids), k), np.int64)
        distances = np.full((len(ids), k), np.inf)
        neighbour_ids[is_query], distances[is_query] = knn_search(
            ids, vectors, ids[is_query], vectors[is_query], distances[is_query, -1], k
        )
        boundary_distances = tree.locate(vectors)[1][:, None]
        exact_counts = (
            (distances < boundary_distances) | np.isinf(boundary_distances)
        ).sum(axis=1) * (pieces == 1)
        pending = np.flatnonzero(is_query & (exact_counts < k))
        own_cell = cell["cell"][0].as_py() if pieces == 1 else -1
        queries_by_cell = {own_cell: pending[:0]}
        queries_by_cell |= {
            cell_id: pending[rows]
            for cell_id, rows in tree.reach(vectors[pending], distances[pending, -1])
            if cell_id != own_cell
        }
        query_indices = np.concatenate(list(queries_by_cell.values()))
        cell_ids = np.repeat(
            list(queries_by_cell), list(map(len, queries_by_cell.values()))
        )[np.argsort(query_indices, kind="stable")]
        counts = np.bincount(query_indices, minlength=len(ids))
        target_cells = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(counts)).astype(np.int32), cell_ids.astype(np.int32)
        )
        input_cols = {name: cell[name] for name in ("id", "vector", "is_asked", "cell")}
        knn_cols = {
            "neighbour_ids": to_list_array(neighbour_ids),
            "distances": to_list_array(distances),
        }
        return pa.table(
            {
                **input_cols,
                **knn_cols,
                "certain": np.where(counts, exact_counts, k),
                "visits": target_cells,
            }
        )

    schema = f"id bigint, vector array<double>, is_asked boolean, cell int, {_NEIGHBOURS_SCHEMA}, certain bigint, visits array<int>"
    assigned_points = index_points.withColumns(
        {"cell": assign_cell("vector"), "piece": _random_salt(pieces)}
    )
    return assigned_points.groupBy("cell", "piece").applyInArrow(search_cell, schema)


def _random_salt(pieces: int) -> Column:
    return KeyedRandom(0, "id").integer("piece", 0, pieces - 1)


def _visit_other_cells(
    housed: DataFrame, k: int, cell_rows: int, pieces: int
) -> DataFrame:
    """Find candidate neighbours in other cells, replicating hot cells and sharding their queries to limit skew."""

    def search_shard(queries: pa.Table, index_points: pa.Table) -> pa.Table:
        neighbour_ids, distances = knn_search(
            index_points["id"].to_numpy(),
            to_matrix(index_points["vector"]),
            queries["id"].to_numpy(),
            to_matrix(queries["vector"]),
            queries["radius"].to_numpy(),
            k,
        )
        return pa.table(
            [queries["id"], to_list_array(neighbour_ids), to_list_array(distances)],
            ["id", "neighbour_ids", "distances"],
        )

    radius = F.col("distances")[k - 1].alias("radius")
    cross_cell_points = housed.where("travels").withColumnRenamed("cell", "home")
    queries = cross_cell_points.select(
        "id", "vector", radius, "home", F.explode("visits").alias("cell")
    )
    shard_counts = F.broadcast(
        queries.groupBy("cell").agg(F.ceil(F.count("*") / cell_rows).alias("shards"))
    )
    queries = queries.join(shard_counts, "cell").withColumn(
        "shard", F.pmod(F.xxhash64("id"), "shards")
    )
    queries = queries.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1)))
    )
    queries = queries.where(
        (F.col("cell") != F.col("home")) | (F.col("piece") != _random_salt(pieces))
    )
    index_points = housed.select(
        "id", "vector", "cell", _random_salt(pieces).alias("piece")
    ).join(shard_counts, "cell")
    index_points = index_points.withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1))
    )
    # Both sides derive from the same DataFrame, so re-alias their columns to avoid ambiguous references in the cogroup.
    queries, index_points = (
        df.toDF(*df.columns).groupBy("cell", "piece", "shard")
        for df in (queries, index_points)
    )
    return queries.cogroup(index_points).applyInArrow(
        search_shard, f"id bigint, {_NEIGHBOURS_SCHEMA}"
    )


def _duplicate_point_neighbours(
    points: DataFrame, index_points: DataFrame, k: int
) -> DataFrame:
    """Match each duplicate excluded from the search to the first ``k`` points with the same vector."""
    excluded_points = points.where("is_asked").join(index_points, "id", "left_anti")
    candidates = index_points.selectExpr(
        "vector", "copy_no AS neighbour_rank", "id AS neighbour_id"
    )
    pairs = lookup_join(
        excluded_points,
        candidates.where(F.col("neighbour_rank") <= k),
        ["vector"],
        "inner",
        spread_by="id",
    )
    return pairs.select(
        "id", "neighbour_rank", "neighbour_id", F.lit(0.0).alias("distance")
    )
