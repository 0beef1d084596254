"""Nearest-neighbour search by inner product, implemented as a block matrix join on int8 codes.

Queries and candidates are hash-partitioned into blocks of bounded size, and one task multiplies the codes of each pair
of blocks (a tile). The quantisation residuals bound the error of these products, so a pair is pruned only if enough
others are guaranteed to score higher. The few remaining pairs are rescored from the original vectors, and each query's
per-tile top-k lists are merged with a heap. Quantisation therefore saves work with no loss of recall.

Neither side is broadcast, so both can be of any size. The work is proportional to the product of their sizes and is
evenly distributed regardless of the vector values.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cached_property
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from guestkeep.llm.batches import to_list_array, sizes_to_offsets, concat_ranges
from guestkeep.operators.joins import lookup_join
from guestkeep.session import shuffle_partitions
from guestkeep.sources.scratch import materialize

# Approximate limits on the vectors and total components per block; whichever is reached first applies.
BLOCK_VECTORS = 2**16
BLOCK_COMPONENTS = 2**22

_MIN_BLOCK_VECTORS = 1024
_STRIP_PRODUCTS = 2**20
_OUTPUT_QUERIES = 1024
_TOP_K_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)


def nearest_by_inner_product(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product as ``query_id``, ``rank``, candidate id and ``score``.

    Scores are computed in double precision from the original vectors, and ties go to the smaller id. Each query is
    compared to candidates with the same dimension and a different id. If there are fewer than ``k``, all are returned,
    so a query with no candidates produces no rows.

    Rows are skipped if the id is null or the vector is null, empty, all zeros or has a null or non-finite component.
    Rows with the same id and dimension are deduplicated to the lexicographically smallest vector. Other columns are
    ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries_df, candidates_df = (
        _filter_valid_vectors(df, id_column, vector_column)
        for df in (queries_df, candidates_df)
    )
    count_dfs = [df.groupBy("dimension").count() for df in (queries_df, candidates_df)]
    grid_df = (
        count_dfs[0]
        .toDF("dimension", "rows")
        .join(count_dfs[1].toDF("dimension", "columns"), "dimension")
    )
    # Larger blocks reduce vector replication, so use the largest size that still gives every task a tile.
    target_block_size = F.sqrt(
        F.col("rows") / shuffle_partitions(queries_df.sparkSession) * F.col("columns")
    )
    max_block_size = F.least(
        F.lit(block_vectors), F.ceil(BLOCK_COMPONENTS / F.col("dimension"))
    )
    block_size = F.least(
        max_block_size, F.greatest(target_block_size, F.lit(_MIN_BLOCK_VECTORS))
    )
    grid_df = materialize(
        grid_df.withColumns(
            {name: F.ceil(F.col(name) / block_size) for name in ("rows", "columns")}
        )
    )

    def group_by_tile(
        df: DataFrame, partition_axis: str, replication_axis: str
    ) -> GroupedData:
        """Hash-partition the vectors along one grid axis, replicate them along the other, and group by tile."""
        tiled_df = lookup_join(df, grid_df, ["dimension"], "inner", spread_by="id")
        tiled_df = tiled_df.withColumn(
            partition_axis, F.pmod(F.xxhash64("id"), f"{partition_axis}s")
        )
        tiled_df = tiled_df.withColumn(
            replication_axis,
            F.explode(F.sequence(F.lit(0), F.col(f"{replication_axis}s") - 1)),
        )
        columns = ["dimension", "row", "column", "id", "vector"]
        # Re-alias the columns to avoid ambiguous references when both sides of the cogroup come from the same table.
        return tiled_df.select(columns).toDF(*columns).groupBy(columns[:3])

    def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries) or not len(candidates):
            return _TOP_K_SCHEMA.empty_table()
        queries, candidates = QuantisedVectors.of_block(
            queries
        ), QuantisedVectors.of_block(candidates)
        chunk_size = _STRIP_PRODUCTS // len(candidates.ids) + 1
        query_chunks = (
            queries.strip(start, chunk_size)
            for start in range(0, len(queries.ids), chunk_size)
        )
        return pa.concat_tables(
            _nearest_in_block(chunk, candidates, k) for chunk in query_chunks
        )

    schema = "query_id bigint, ids array<bigint>, scores array<double>"
    tiles = group_by_tile(queries_df, "row", "column").cogroup(
        group_by_tile(candidates_df, "column", "row")
    )
    tile_top_k_df = (
        tiles.applyInArrow(search_tile, schema)
        .repartition("query_id")
        .sortWithinPartitions("query_id")
    )
    top_k_df = tile_top_k_df.mapInArrow(
        lambda batches: _merge_top_k(batches, k), schema
    )
    exploded_df = top_k_df.select(
        "query_id", F.posexplode(F.arrays_zip("ids", "scores"))
    )
    ranked_df = exploded_df.selectExpr("query_id", "pos + 1", "col.ids", "col.scores")
    return ranked_df.toDF("query_id", "rank", id_column, "score")


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    is_finite = F.forall("vector", lambda component: F.abs(component) < float("inf"))
    valid_df = df.where(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda component: component != 0)
    )
    return valid_df.withColumn("dimension", F.size("vector"))


@dataclass(frozen=True)
class QuantisedVectors:
    """Vectors decomposed as ``scales * (codes + residuals)``, with the L2 norms of the int8 codes and residuals."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    code_norms: np.ndarray
    rest_norms: np.ndarray

    @classmethod
    def of_block(cls, block: pa.Table) -> QuantisedVectors:
        ids = block["id"].to_numpy()
        vectors = (
            pc.list_flatten(block["vector"])
            .to_numpy()
            .reshape(len(ids), -1)
            .astype(np.float64)
        )
        if len(np.unique(ids)) < len(ids):
            order = np.lexsort(vectors.T[::-1])
            ids, first_indices = np.unique(ids[order], return_index=True)
            vectors = vectors[order[first_indices]]
        max_abs = np.abs(vectors).max(axis=1)
        scaled = vectors / max_abs[:, None] * 127
        codes = np.rint(scaled)
        # The epsilon covers floating-point error in both the bounds and the recomputed scores.
        residual_norms = np.linalg.norm(scaled - codes, axis=1) + 1e-6
        return cls(
            ids,
            vectors,
            codes.astype(np.int8),
            max_abs / 127,
            np.linalg.norm(codes, axis=1),
            residual_norms,
        )

    def strip(self, start: int, size: int) -> QuantisedVectors:
        return QuantisedVectors(
            *(getattr(self, field.name)[start : start + size] for field in fields(self))
        )

    @cached_property
    def _factors(self) -> np.ndarray:
        """The codes as floats, since NumPy has no fast integer matmul. The dtype is wide enough to keep sums exact."""
        return self.codes.astype(
            np.float32 if self.codes.shape[1] * 127**2 < 2**24 else np.float64
        )

    def bounds(self, other: QuantisedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the inner products with ``other``, each row in units of its own scale."""
        products = (self._factors @ other._factors.T) * other.scales
        other_norms = (
            np.stack([other.rest_norms, other.code_norms + other.rest_norms])
            * other.scales
        )
        errors = np.column_stack([self.code_norms, self.rest_norms]) @ other_norms
        return products - errors, products + errors


def _nearest_in_block(
    queries: QuantisedVectors, candidates: QuantisedVectors, k: int
) -> pa.Table:
    lower_bounds, upper_bounds = queries.bounds(candidates)
    # Prune against the (k + 1)th largest lower bound, since a query may match itself.
    cutoff_index = max(len(candidates.ids) - k - 1, 0)
    lower_bounds.partition(cutoff_index, axis=1)
    query_indices, candidate_indices = np.nonzero(
        upper_bounds >= lower_bounds[:, cutoff_index, None]
    )
    is_not_self = queries.ids[query_indices] != candidates.ids[candidate_indices]
    query_indices = query_indices[is_not_self]
    candidate_indices = candidate_indices[is_not_self]

    # Sum one component at a time so that identical vectors get identical scores in every tile.
    scores = np.zeros(len(query_indices))
    for query_components, candidate_components in zip(
        queries.vectors.T, candidates.vectors.T
    ):
        scores += (
            query_components[query_indices] * candidate_components[candidate_indices]
        )
    candidate_counts = np.bincount(query_indices, minlength=len(queries.ids))
    top_k_indices = np.lexsort(
        (candidates.ids[candidate_indices], -scores, query_indices)
    )[
        concat_ranges(
            sizes_to_offsets(candidate_counts)[:-1], candidate_counts.clip(max=k)
        )
    ]
    offsets = sizes_to_offsets(candidate_counts.clip(max=k))
    arrays = [
        queries.ids,
        to_list_array(candidates.ids[candidate_indices[top_k_indices]], offsets),
        to_list_array(scores[top_k_indices], offsets),
    ]
    return pa.table(arrays, schema=_TOP_K_SCHEMA)


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge each query's results from any number of tiles by streaming them through a heap of size ``k``."""

    def iter_query_top_k() -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for row in batch.to_pandas().itertuples(index=False)
        )
        for query_id, query_rows in groupby(rows, itemgetter(0)):
            entries = (
                entry
                for _, ids, scores in query_rows
                for entry in zip((-scores).tolist(), ids.tolist())
            )
            top_k = heapq.nsmallest(k, entries)
            yield {
                "query_id": query_id,
                "ids": [entry[1] for entry in top_k],
                "scores": [-entry[0] for entry in top_k],
            }

    merged_rows = iter_query_top_k()
    while batch_rows := list(islice(merged_rows, _OUTPUT_QUERIES)):
        yield pa.RecordBatch.from_pylist(batch_rows, _TOP_K_SCHEMA)
