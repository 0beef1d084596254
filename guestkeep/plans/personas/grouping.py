"""Persona clustering and selection of the number of clusters."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.functions.stays import is_completed
from guestkeep.operators.joins import sort_merge_join
from guestkeep.operators.prototypes import Clustering, fit_prototypes
from guestkeep.operators.silhouette import compute_silhouettes
from guestkeep.plans.features.labels import read_guests
from guestkeep.plans.features.rfm import stay_features
from guestkeep.plans.features.totals import guest_totals
from guestkeep.settings import SEED
from guestkeep.sources.outputs import Outputs
from guestkeep.sources.scratch import materialize
from guestkeep.sources.tables import BOOKINGS

PERSONA_COUNT = 4
PERSONAS_FILE = "personas.json"

NUMERIC_PERSONA_FEATURES = (
    "log_stays",
    "monetary_avg_per_booking",
    "avg_nights_per_stay",
    "cancellation_rate",
)
FAVOURITE_COLUMNS = {
    "favourite_room": "room_type",
    "favourite_channel": "booking_channel",
}


def build_persona_features(guests: DataFrame, bookings: DataFrame) -> DataFrame:
    """Build clustering features for each guest with a completed stay. Ties for a favourite are broken by sort order."""
    value_counts = (
        bookings.where(is_completed())
        .unpivot("customer_id", list(FAVOURITE_COLUMNS.values()), "trait", "value")
        .groupBy("customer_id", "trait", "value")
        .count()
    )

    def get_mode(column: str) -> Column:
        return F.min(
            F.when(F.col("trait") == column, F.struct(-F.col("count"), "value"))
        )["value"]

    favourites = value_counts.groupBy("customer_id").agg(
        *[get_mode(col).alias(name) for name, col in FAVOURITE_COLUMNS.items()]
    )
    # Spark could push a semi join below the aggregation, sending all bookings for a skewed key to one task.
    totals = sort_merge_join(
        guest_totals(bookings), guests.select("customer_id").distinct(), "customer_id"
    )
    features = totals.withColumns(
        {**stay_features(), "log_stays": F.log1p("completed_count")}
    )
    return materialize(
        sort_merge_join(
            features.select("customer_id", *NUMERIC_PERSONA_FEATURES),
            favourites,
            "customer_id",
        )
    )


def fit_personas(
    features: DataFrame, counts: Sequence[int], seed: int
) -> dict[int, Clustering]:
    return fit_prototypes(
        features,
        NUMERIC_PERSONA_FEATURES,
        list(FAVOURITE_COLUMNS),
        "customer_id",
        counts,
        seed,
    )


def predict_personas(features: DataFrame, model: Clustering) -> DataFrame:
    return features.select("customer_id", model.cluster().alias("persona"))


def with_persona(
    guests: DataFrame, features: DataFrame, model: Clustering
) -> DataFrame:
    return sort_merge_join(guests, predict_personas(features, model), "customer_id")


def profile_personas(features: DataFrame, model: Clustering) -> DataFrame:
    """Return each persona's size and cluster prototype in the original feature units."""
    profiles = features.groupBy(model.cluster().alias("persona")).agg(
        F.count("*").alias("customer_count"),
        F.expm1(F.avg("log_stays")).alias("typical_stays"),
        *[
            F.avg(name).alias(name)
            for name in NUMERIC_PERSONA_FEATURES
            if name != "log_stays"
        ],
    )
    favourites = zip(
        FAVOURITE_COLUMNS, zip(*[prototype.modes for prototype in model.prototypes])
    )
    return profiles.withColumns(
        {name: F.lit(list(modes))[F.col("persona")] for name, modes in favourites}
    )


def guest_personas(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    count: int = PERSONA_COUNT,
    seed: int = SEED,
) -> DataFrame:
    """Cluster guests into personas by booking behaviour, and save the model and persona profiles.

    The features are stay frequency, average length of stay, average spend, cancellation rate, and favourite room
    and channel. ``dissimilarity`` measures how far a guest is from their persona's prototype.
    """
    outputs = Outputs(spark, output_dir)
    features = build_persona_features(
        read_guests(spark, data_dir), BOOKINGS.read(spark, data_dir)
    )
    model = fit_personas(features, [count], seed)[count]
    outputs.save(PERSONAS_FILE, partial(model.save, spark))
    outputs.save_reports(persona_profiles=profile_personas(features, model))
    return features.withColumn("persona", model.cluster()).select(
        "customer_id",
        *FAVOURITE_COLUMNS,
        "persona",
        model.dissimilarity("persona").alias("dissimilarity"),
    )


def persona_silhouette(
    spark: SparkSession,
    data_dir: str,
    counts: tuple[int, ...] = (3, 4, 5),
    seed: int = SEED,
) -> DataFrame:
    """Select the number of personas with the highest mean silhouette score, preferring fewer on a tie.

    A guest's score ranges from -1 to 1, and is high when they are much closer to their own cluster than to any
    other.
    """
    features = build_persona_features(
        read_guests(spark, data_dir), BOOKINGS.read(spark, data_dir)
    )
    models = fit_personas(features, counts, seed)
    assignments = {count: model.cluster() for count, model in models.items()}
    scores = materialize(
        compute_silhouettes(
            features, models[counts[0]].traits, "customer_id", assignments
        )
    )
    scores = scores.withColumnsRenamed(
        {"cluster_count": "persona_count", "cluster": "persona"}
    )
    means = dict.fromkeys(sorted(counts), 0.0) | dict(
        scores.groupBy("persona_count").avg("silhouette").collect()
    )
    mean = F.coalesce(
        *[
            F.when(F.col("persona_count") == count, value)
            for count, value in means.items()
        ]
    )
    return scores.withColumns(
        {
            "mean_silhouette": mean,
            "is_best": F.col("persona_count") == max(means, key=means.get),
        }
    )
