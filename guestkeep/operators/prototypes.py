"""K-prototypes clustering for mixed numeric and categorical features (Huang, 1998).

Dissimilarity is the squared distance between standardised numeric features plus a fixed cost per categorical
mismatch. Each iteration is one aggregation over all rows, shared by all the cluster counts being fitted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from guestkeep.functions.draws import KeyedRandom
from guestkeep.functions.literals import sql_text
from guestkeep.session import run_concurrently
from guestkeep.sources import files

MISMATCH_COST = 0.5
MAX_ITERATIONS = 200
# A clustering has converged when at most this fraction of rows is closer to another cluster's prototype.
CONVERGENCE_FRACTION = 0.01

_DISTANCE_EPSILON = 1e-18
_SEED_SAMPLE_ROWS = 512
_INIT_ATTEMPTS = 10
_INIT_ITERATIONS = 25


@dataclass(frozen=True)
class Prototype:
    """A cluster centre: the unscaled means of the numeric features and the modes of the categorical features."""

    means: list[float]
    modes: list[str]


@dataclass(frozen=True)
class FeatureSpace:
    """The feature columns, with the mean and population standard deviation of each numeric feature."""

    numeric: list[str]
    categorical: list[str]
    means: list[float]
    deviations: list[float]

    @classmethod
    def measure(
        cls, df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
    ) -> FeatureSpace:
        means = [F.zeroifnull(F.avg(name)) for name in numeric]
        stddevs = [
            F.when(F.min(name) < F.max(name), F.stddev_pop(name)).otherwise(0.0)
            for name in numeric
        ]
        return cls(
            list(numeric),
            list(categorical),
            *df.agg(F.array(*means), F.array(*stddevs)).collect()[0],
        )

    def squared_distance_sql(self, means: Sequence[float]) -> str:
        diffs = [
            f"(({name} - {m!r}D) * {1 / d!r}D)"
            for name, m, d in zip(self.numeric, means, self.deviations)
            if d
        ]
        return " + ".join([f"{diff} * {diff}" for diff in diffs]) or "0D"

    def dissimilarities(self, prototypes: Sequence[Prototype]) -> Column:
        """Return an array column of the row's dissimilarity to each prototype."""

        def build_dissimilarity_sql(prototype: Prototype) -> str:
            mismatches = [
                f"int({name} != {sql_text(mode)})"
                for name, mode in zip(self.categorical, prototype.modes)
            ]
            return f"{self.squared_distance_sql(prototype.means)} + {MISMATCH_COST}D * ({' + '.join(mismatches)})"

        return F.expr(f"array({', '.join(map(build_dissimilarity_sql, prototypes))})")

    def nearest(self, prototypes: Sequence[Prototype]) -> Column:
        """Return the index of the nearest prototype, breaking ties by lowest index."""
        costs = self.dissimilarities(prototypes)
        return (F.array_position(costs, F.array_min(costs)) - 1).cast("int")

    def squared_distance(self, one: Prototype, other: Prototype) -> float:
        return sum(
            ((a - b) / d) ** 2
            for a, b, d in zip(one.means, other.means, self.deviations)
            if d
        )


@dataclass(frozen=True)
class Clustering:
    """A fitted k-prototypes model.

    Rows are assigned to the nearest of ``centres``; ``prototypes`` holds the means and modes of the resulting
    clusters. Both are stored so that a reloaded model reproduces the assignments made during fitting.
    """

    traits: FeatureSpace
    centres: list[Prototype]
    prototypes: list[Prototype]

    def cluster(self) -> Column:
        return self.traits.nearest(self.centres)

    def dissimilarity(self, cluster: str) -> Column:
        """Return the row's dissimilarity to the prototype of the cluster whose ID is in column ``cluster``."""
        return self.traits.dissimilarities(self.prototypes)[F.col(cluster)]

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Clustering:
        saved = files.read_json(spark, path)
        return cls(
            FeatureSpace(**saved["traits"]),
            *([Prototype(**p) for p in saved[n]] for n in ("centres", "prototypes")),
        )


def fit_prototypes(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    key: str,
    cluster_counts: Sequence[int],
    seed: int,
) -> dict[int, Clustering]:
    """Fit one model to the table ``df`` per cluster count. No cluster is empty if there are enough distinct rows."""
    features, row_count = run_concurrently(
        df.sparkSession,
        lambda: FeatureSpace.measure(df, numeric, categorical),
        df.count,
    )
    sample_df = df.where(
        KeyedRandom(seed, key).uniform("prototypes") * row_count < _SEED_SAMPLE_ROWS
    )
    sample = sorted(
        sample_df.select(F.array(*numeric), F.array(*categorical)).collect()
    )
    sample = sample or [([0.0] * len(numeric), [""] * len(categorical))]
    centres = {
        k: _initialise_centres(sample, features, k, seed) for k in cluster_counts
    }
    prev_centres: dict[int, list[Prototype]] = {}
    converged: dict[int, Clustering] = {}
    for _ in range(MAX_ITERATIONS):
        for k, clusters in _summarise_clusters(
            df, features, centres, prev_centres
        ).items():
            if (
                k in prev_centres
                and sum(cluster.moved for cluster in clusters.values())
                <= CONVERGENCE_FRACTION * row_count
            ):
                converged[k] = Clustering(features, prev_centres.pop(k), centres.pop(k))
                continue
            prev_centres[k], centres[k] = centres[k], list(centres[k])
            for cluster_id, cluster in clusters.items():
                centres[k][cluster_id] = Prototype(cluster.means, cluster.modes)
            if len(clusters) < k and (
                farthest_point := _find_farthest_point(
                    df, features, prev_centres[k], key
                )
            ):
                centres[k][min(set(range(k)) - set(clusters))] = farthest_point
                del prev_centres[k]
        if not centres:
            return converged
    raise RuntimeError(f"The clusters did not settle in {MAX_ITERATIONS} iterations")


def _find_farthest_point(
    df: DataFrame, features: FeatureSpace, centres: list[Prototype], key: str
) -> Prototype | None:
    """Return the point farthest from its nearest centre, used to reseed an empty cluster.

    Returns ``None`` if every row coincides with a centre.
    """
    min_cost = F.array_min(features.dissimilarities(centres))
    candidates_df = df.where(min_cost > _DISTANCE_EPSILON).orderBy(min_cost.desc(), key)
    farthest_row = candidates_df.select(
        F.array(*features.numeric), F.array(*features.categorical)
    ).first()
    return Prototype(*farthest_row) if farthest_row else None


def _summarise_clusters(
    df: DataFrame,
    features: FeatureSpace,
    centres: dict[int, list[Prototype]],
    earlier: dict[int, list[Prototype]],
) -> dict[int, dict[int, Row]]:
    """Return statistics for each non-empty cluster, keyed by cluster count and cluster ID.

    Each entry holds the size, means, modes and number of rows reassigned to the cluster since the ``earlier`` centres.
    """
    assignments = {f"now_{k}": features.nearest(centres[k]) for k in centres}
    prev_assignments = {
        f"before_{k}": features.nearest(earlier.get(k, centres[k])) for k in centres
    }
    stack_args = ", ".join(f"{k}, now_{k}, now_{k} != before_{k}" for k in centres)
    value_stats_df = (
        df.withColumns(assignments | prev_assignments)
        .selectExpr(
            "*", f"stack({len(centres)}, {stack_args}) AS (of, cluster, has_moved)"
        )
        .select(
            "*", F.posexplode(F.array(*features.categorical)).alias("trait", "value")
        )
        .groupBy("of", "cluster", "trait", "value")
        .agg(
            F.count("*").alias("size"),
            F.count_if("has_moved").alias("moved"),
            *[F.sum(name).alias(name) for name in features.numeric],
        )
    )

    def compute_total(name: str) -> Column:
        return F.sum(F.when(F.col("trait") == 0, F.col(name)))

    def compute_mode(feature_index: int) -> Column:
        return F.min(
            F.when(F.col("trait") == feature_index, F.struct(-F.col("size"), "value"))
        )["value"]

    cluster_stats_df = value_stats_df.groupBy("of", "cluster").agg(
        compute_total("size").alias("size"),
        compute_total("moved").alias("moved"),
        F.array(
            *[compute_total(name) / compute_total("size") for name in features.numeric]
        ).alias("means"),
        F.array(*map(compute_mode, range(len(features.categorical)))).alias("modes"),
    )
    cluster_stats = cluster_stats_df.collect()
    return {
        k: {row.cluster: row for row in cluster_stats if row.of == k} for k in centres
    }


def _initialise_centres(
    sample: Sequence[Row], features: FeatureSpace, count: int, seed: int
) -> list[Prototype]:
    """Return the lowest-cost centres from several k-means++ initialisations.

    Each is refined on the sample, which saves most of the passes over the full dataset.
    """
    rng = np.random.default_rng([seed, count])
    numeric = np.array([row[0] for row in sample])
    categorical = np.array([row[1] for row in sample], dtype=object)
    labels, codes = np.unique(categorical, return_inverse=True)
    scale = np.array([stddev or np.inf for stddev in features.deviations])

    def compute_costs(means: np.ndarray, modes: np.ndarray) -> np.ndarray:
        distances = (((numeric[:, None] - means) / scale) ** 2).sum(axis=2)
        return distances + MISMATCH_COST * (codes[:, None] != modes).sum(axis=2)

    def fit_sample() -> tuple[np.ndarray, np.ndarray]:
        centre_indices = [rng.integers(len(sample))]
        while len(centre_indices) < count:
            min_costs = compute_costs(
                numeric[centre_indices], codes[centre_indices]
            ).min(axis=1)
            centre_indices.append(
                rng.choice(
                    len(sample),
                    p=min_costs / min_costs.sum() if min_costs.any() else None,
                )
            )
        means, modes, assignments = numeric[centre_indices], codes[centre_indices], None
        for _ in range(_INIT_ITERATIONS):
            prev_assignments, assignments = assignments, compute_costs(
                means, modes
            ).argmin(axis=1)
            if np.array_equal(prev_assignments, assignments):
                break
            for cluster_id in np.unique(assignments):
                means[cluster_id] = numeric[assignments == cluster_id].mean(axis=0)
                modes[cluster_id] = [
                    np.bincount(column).argmax()
                    for column in codes[assignments == cluster_id].T
                ]
        return means, modes

    means, modes = min(
        (fit_sample() for _ in range(_INIT_ATTEMPTS)),
        key=lambda fit: compute_costs(*fit).min(axis=1).sum(),
    )
    return [
        Prototype(mean.tolist(), labels[mode].tolist())
        for mean, mode in zip(means, modes)
    ]
