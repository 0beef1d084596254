"""Drift detection between earlier and current persona clusters."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.functions.dates import subtract_years
from guestkeep.operators.prototypes import MISMATCH_COST, Clustering
from guestkeep.plans.features.labels import history_until, read_guests
from guestkeep.plans.personas.grouping import (
    PERSONA_COUNT,
    PERSONAS_FILE,
    fit_personas,
    build_persona_features,
)
from guestkeep.session import run_concurrently, create_small_df
from guestkeep.settings import REPORT_DATE, SEED
from guestkeep.sources.tables import BOOKINGS

MAX_MATCHED_PERSONAS = 8

DRIFT_REPORT = (
    "old_persona int, new_persona int, old_guests bigint, new_guests bigint, old_share double, new_share double, "
    "prototype_shift double, overlap double, has_drifted boolean, agreement double, should_retrain boolean"
)


@dataclass(frozen=True)
class DriftThresholds:
    """Limits on prototype shift, share change and overlap. A persona that violates any of them has drifted."""

    max_prototype_shift: float = 0.75
    max_share_change: float = 0.1
    min_overlap: float = 0.7


DEFAULT_DRIFT_THRESHOLDS = DriftThresholds()


def _category_shares(
    features_df: DataFrame, model: Clustering, labels: list[int], weights: list[float]
) -> DataFrame:
    """Explode each guest's categorical features and attach their cluster's entries in ``labels`` and ``weights``."""
    categories = F.posexplode(F.array(*model.traits.categorical)).alias(
        "trait", "value"
    )
    assigned_df = features_df.select(model.cluster().alias("cluster"), categories)
    cluster = F.col("cluster")
    return assigned_df.withColumns(
        {"persona": F.lit(labels)[cluster], "share": F.lit(weights)[cluster]}
    )


def compare_personas(
    old_df: DataFrame,
    old_model: Clustering,
    new_df: DataFrame,
    new_model: Clustering,
    limits: DriftThresholds,
) -> DataFrame:
    """Match each old persona to a new one and return one row of drift metrics per pair.

    Both models assign the current guests to clusters, and personas are matched to maximize agreement.
    ``overlap`` is the Jaccard similarity of the two personas' members, and ``agreement`` is the share of all guests
    with matching assignments. ``prototype_shift`` is the squared distance between the personas' means under the old
    model's scaling, plus ``MISMATCH_COST`` times the total variation distance of each categorical feature. A change
    of mode between nearly tied values therefore contributes very little.
    """
    contingency_df = new_df.groupBy(
        old_model.cluster().alias("old"), new_model.cluster().alias("new")
    ).count()
    pair_rows, old_size_rows = run_concurrently(
        new_df.sparkSession,
        contingency_df.collect,
        old_df.groupBy(old_model.cluster()).count().collect,
    )
    pair_counts = Counter({(old, new): count for old, new, count in pair_rows})
    old_sizes = Counter(dict(old_size_rows))
    labels = list(range(len(new_model.centres)))
    matching = max(
        permutations(labels),
        key=lambda candidate: sum(pair_counts[pair] for pair in enumerate(candidate)),
    )

    new_sizes = [
        sum(count for pair, count in pair_counts.items() if pair[1] == new)
        for new in labels
    ]
    old_shares_df = _category_shares(
        old_df, old_model, labels, [-1 / (old_sizes[old] or 1) for old in labels]
    )
    new_shares_df = _category_shares(
        new_df,
        new_model,
        [*map(matching.index, labels)],
        [1 / (size or 1) for size in new_sizes],
    )
    changes_df = (
        old_shares_df.union(new_shares_df)
        .groupBy("persona", "trait", "value")
        .agg(F.abs(F.sum("share")).alias("change"))
    )
    category_distances = dict(
        changes_df.groupBy("persona").agg(F.sum("change") / 2).collect()
    )

    report_rows = []
    for old, new in enumerate(matching):
        new_size = new_sizes[new]
        union_size = sum(
            count
            for pair, count in pair_counts.items()
            if pair[0] == old or pair[1] == new
        )
        old_share = old_sizes[old] / (old_sizes.total() or 1)
        new_share = new_size / (pair_counts.total() or 1)
        shift = old_model.traits.squared_distance(
            old_model.prototypes[old], new_model.prototypes[new]
        )
        shift += MISMATCH_COST * category_distances.get(old, 0)
        overlap = pair_counts[old, new] / union_size if union_size else 1.0
        has_drifted = (
            shift > limits.max_prototype_shift
            or abs(new_share - old_share) > limits.max_share_change
            or overlap < limits.min_overlap
        )
        report_rows.append(
            (
                old,
                new,
                old_sizes[old],
                new_size,
                old_share,
                new_share,
                shift,
                overlap,
                has_drifted,
            )
        )
    agreement = (
        sum(pair_counts[pair] for pair in enumerate(matching)) / pair_counts.total()
        if pair_counts
        else 1.0
    )
    overall_metrics = agreement, any(row[-1] for row in report_rows)
    return create_small_df(
        new_df.sparkSession,
        [(*row, *overall_metrics) for row in report_rows],
        DRIFT_REPORT,
    )


def persona_drift(
    spark: SparkSession,
    data_dir: str,
    personas_dir: str | None = None,
    until: date = REPORT_DATE,
    since: date | None = None,
    count: int = PERSONA_COUNT,
    limits: DriftThresholds = DEFAULT_DRIFT_THRESHOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Fit personas as of two dates (a year apart by default), match them, and report whether retraining is needed.

    Both models use lookback windows of equal length, so longer guest tenure isn't mistaken for drift.
    If ``personas_dir`` is given, its saved model is used as the baseline and overrides ``count``.
    """
    saved_model = (
        Clustering.load(spark, f"{personas_dir}/{PERSONAS_FILE}")
        if personas_dir
        else None
    )
    count = len(saved_model.centres) if saved_model else count
    if count > MAX_MATCHED_PERSONAS:
        raise ValueError(f"At most {MAX_MATCHED_PERSONAS} personas can be matched")
    guests_df = read_guests(spark, data_dir)
    bookings_df = BOOKINGS.read(spark, data_dir)

    def fit_as_of(
        as_of: date, pretrained_model: Clustering | None = None
    ) -> tuple[DataFrame, Clustering]:
        features_df = build_persona_features(
            guests_df, history_until(bookings_df, as_of)
        )
        return (
            features_df,
            pretrained_model or fit_personas(features_df, [count], seed)[count],
        )

    old, new = run_concurrently(
        spark,
        partial(fit_as_of, since or subtract_years(until, 1), saved_model),
        partial(fit_as_of, until),
    )
    return compare_personas(*old, *new, limits)
