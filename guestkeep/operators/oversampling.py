"""Synthetic minority oversampling (SMOTE; Chawla, Bowyer, Hall and Kegelmeyer, JAIR 16, 2002)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestkeep.functions.draws import KeyedRandom
from guestkeep.operators.joins import lookup_join
from guestkeep.operators.neighbours import nearest_neighbours
from guestkeep.operators.ordering import add_row_numbers
from guestkeep.operators.splits import ClassSizes
from guestkeep.sources.scratch import materialize


@dataclass(frozen=True)
class Oversampling:
    """SMOTE settings: the target minority-to-majority ratio and the nearest-neighbour search parameters."""

    minority_ratio: float = 0.6
    neighbours: int = 5
    exact_share: float = 1.0

    def sizes_after(self, sizes: ClassSizes) -> ClassSizes:
        target = math.floor(max(sizes) * Fraction(str(self.minority_ratio)))
        return tuple(
            max(size, target) if label == minority_label(sizes) else size
            for label, size in enumerate(sizes)
        )


DEFAULT_OVERSAMPLING = Oversampling()


def minority_label(sizes: ClassSizes) -> int:
    """Return the label of the smaller class, or 1 on a tie."""
    return int(sizes[1] <= sizes[0])


def minority_points(
    df: DataFrame, features: Sequence[str], label_col: str, key: str, sizes: ClassSizes
) -> DataFrame:
    """Return the minority-class rows as ``id`` and ``vector`` columns for the nearest-neighbour search."""
    vector = F.array(*features).cast("array<double>")
    return df.where(F.col(label_col) == minority_label(sizes)).select(
        F.col(key).alias("id"), vector.alias("vector")
    )


def generate_synthetic_rows(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    key: str,
    sizes: ClassSizes,
    settings: Oversampling,
    seed: int,
) -> DataFrame:
    """Generate the rows needed to reach the target minority size, given the table ``df`` and its class ``sizes``.

    Each row is interpolated by a random factor ``blend`` between a random minority row (``base_id``) and one of
    its nearest neighbours (``neighbour_id``). Integer features are truncated. The neighbour search runs only for
    the sampled base rows.
    """
    num_samples = sum(settings.sizes_after(sizes)) - sum(sizes)
    if num_samples and min(sizes) <= settings.neighbours:
        raise ValueError(
            f"Oversampling needs over {settings.neighbours} minority rows, but there are {min(sizes)}"
        )

    minority_df = minority_points(df, features, label_col, key, sizes).where(
        F.lit(num_samples > 0)
    )
    minority_df, minority_count = add_row_numbers(minority_df, ["id"], "place")
    rng = KeyedRandom(seed, "sample_no")
    random_cols = {
        "place": rng.index("base", max(minority_count, 1)) + 1,
        "neighbour_rank": rng.integer("neighbour", 1, settings.neighbours),
        "blend": rng.uniform("blend"),
    }
    samples_df = (
        df.sparkSession.range(1, num_samples + 1)
        .toDF("sample_no")
        .withColumns(random_cols)
    )
    bases_df = samples_df.select("place").distinct().withColumn("is_asked", F.lit(True))
    points_df = minority_df.join(bases_df, "place", "left").fillna({"is_asked": False})
    neighbours_df = nearest_neighbours(
        points_df, settings.neighbours, settings.exact_share
    )

    # Base rows are sampled uniformly, but identical rows share the same few neighbours, which skews the join key.
    pairs_df = materialize(
        samples_df.join(minority_df, "place").join(
            neighbours_df, ["id", "neighbour_rank"]
        )
    )
    neighbour_vectors_df = minority_df.selectExpr(
        "id AS neighbour_id", "vector AS toward"
    )
    joined_df = lookup_join(
        pairs_df, neighbour_vectors_df, ["neighbour_id"], "inner", spread_by="sample_no"
    )

    def interpolate_feature(index: int, name: str) -> Column:
        value = F.expr(f"vector[{index}] + blend * (toward[{index}] - vector[{index}])")
        return value.cast(df.schema[name].dataType).alias(name)

    return joined_df.select(
        "sample_no",
        F.lit(minority_label(sizes)).alias(label_col),
        F.col("id").alias("base_id"),
        "neighbour_id",
        "blend",
        *[interpolate_feature(index, name) for index, name in enumerate(features)],
    )
