"""Exact silhouette coefficients for mixed numeric and categorical features in linear time.

A row's mean dissimilarity to a cluster does not require pairwise distances. For numeric features it is the squared
distance to the cluster's mean plus the cluster's variance. For a categorical feature it follows from the fraction
of members that have the same value as the row.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from guestkeep.functions.ratios import ratio_or_zero
from guestkeep.operators.joins import lookup_join
from guestkeep.operators.prototypes import MISMATCH_COST, FeatureSpace
from guestkeep.session import run_concurrently
from guestkeep.sources.scratch import materialize


def compute_silhouettes(
    df: DataFrame, features: FeatureSpace, key: str, assignments: Mapping[int, Column]
) -> DataFrame:
    """Return ``cluster_count``, ``key``, ``cluster`` and ``silhouette`` for each row and each cluster count.

    The silhouette is 0 for a singleton cluster, when there is only one cluster, or when both mean dissimilarities are 0.
    """
    assigned_df = df.withColumns(
        {f"of_{k}": cluster for k, cluster in assignments.items()}
    )
    stack_expr = F.stack(
        F.lit(len(assignments)),
        *[c for k in assignments for c in (F.lit(k), F.col(f"of_{k}"))],
    )
    input_cols = [key, *features.numeric, *features.categorical]
    stacked_df = materialize(
        assigned_df.select(*input_cols, stack_expr.alias("cluster_count", "cluster"))
    )
    moments_df = stacked_df.groupBy("cluster_count", "cluster").agg(
        F.count("*").alias("size"),
        # Clamp the mean to [min, max], or rounding error would give identical rows a non-zero distance.
        F.array(
            *[
                F.least(F.greatest(F.avg(n), F.min(n)), F.max(n))
                for n in features.numeric
            ]
        ).alias("means"),
        F.array(*map(F.var_pop, features.numeric)).alias("variances"),
    )
    member_counts = F.array(
        *[
            F.count_if(F.col("cluster") == cluster_id)
            for cluster_id in range(max(assignments))
        ]
    )

    def count_by_category(name: str) -> DataFrame:
        return materialize(
            stacked_df.groupBy("cluster_count", name).agg(
                member_counts.alias(f"same_{name}")
            )
        )

    clusters, *category_count_dfs = run_concurrently(
        df.sparkSession,
        moments_df.collect,
        *[partial(count_by_category, name) for name in features.categorical],
    )
    joined_df = stacked_df
    for name, counts_df in zip(features.categorical, category_count_dfs):
        joined_df = lookup_join(
            joined_df, counts_df, ["cluster_count", name], "inner", spread_by=key
        )

    def score_clustering(k: int) -> DataFrame:
        clusters_for_k = sorted(
            cluster for cluster in clusters if cluster.cluster_count == k
        )
        return _silhouettes_for_clusters(
            joined_df.where(F.col("cluster_count") == k), features, clusters_for_k
        )

    return reduce(DataFrame.union, map(score_clustering, assignments)).select(
        "cluster_count", key, "cluster", "silhouette"
    )


def _silhouettes_for_clusters(
    df: DataFrame, features: FeatureSpace, clusters: list[Row]
) -> DataFrame:
    def mean_dissimilarity(cluster: Row) -> Column:
        """Return the mean dissimilarity to the cluster's members, excluding the row itself; null if there are none."""
        scaled_variance = sum(
            variance / d**2
            for variance, d in zip(cluster.variances, features.deviations)
            if d
        )
        distances = f"{cluster.size} * ({features.squared_distance_sql(cluster.means)} + {scaled_variance!r}D)"
        mismatches = " + ".join(
            f"{cluster.size} - same_{name}[{cluster.cluster}]"
            for name in features.categorical
        )
        other_member_count = f"{cluster.size} - int(cluster = {cluster.cluster})"
        return F.expr(
            f"try_divide({distances} + {MISMATCH_COST}D * ({mismatches}), {other_member_count})"
        )

    def min_dissimilarity(same_cluster: bool) -> Column:
        candidates = [
            F.when((F.col("cluster") == i) == same_cluster, F.col(f"to_{i}"))
            for i in cluster_ids
        ]
        return F.array_min(F.array(*candidates).cast("array<double>"))

    cluster_ids = [cluster.cluster for cluster in clusters]
    costs_df = df.withColumns(
        {f"to_{cluster.cluster}": mean_dissimilarity(cluster) for cluster in clusters}
    )
    costs_df = costs_df.select(
        *df.columns,
        min_dissimilarity(True).alias("within"),
        min_dissimilarity(False).alias("across"),
    )
    separation = F.col("across") - F.col("within")
    return costs_df.withColumn(
        "silhouette", ratio_or_zero(separation, F.greatest("across", "within"))
    )
