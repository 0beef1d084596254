"""Class-weighted logistic regression with L2 regularisation on unscaled features.

The model is fitted with Newton's method: each pass aggregates the loss, gradient and Hessian in Spark, and about ten
passes suffice. Spark ML's L-BFGS needs hundreds on unscaled, collinear features, and stops before reaching the
minimum when one account's totals are extreme outliers.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.operators.splits import ClassSizes
from guestkeep.sources import files

log = logging.getLogger(__name__)

MAX_ITERATIONS = 1000
# Each pass evaluates several multiples of the Newton step at once, so the line search needs no extra passes.
_STEP_LENGTHS = np.array([1.0, 2.0, 4.0, 0.3])
# Stop when the predicted decrease in the objective falls below this value.
_TOLERANCE = 1e-8


@dataclass(frozen=True)
class LogisticModel:
    coefficients: dict[str, float]
    intercept: float

    def log_odds(self) -> Column:
        terms = [f"{weight!r}D * {name}" for name, weight in self.coefficients.items()]
        return F.expr(" + ".join([f"{self.intercept!r}D", *terms]))

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-self.log_odds()))

    def log_loss(self, label: str) -> Column:
        """Return the per-row log loss in a numerically stable form that stays finite for extreme predictions."""
        neg_margin = self.log_odds() * (1 - 2 * F.col(label))
        return F.greatest(neg_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(neg_margin)))

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        return cls(**files.read_json(spark, path))


def balanced_weights(
    sizes: ClassSizes, weight_ratio: float = 1.0
) -> tuple[float | None, float | None]:
    """Return class weights giving class 1 ``weight_ratio`` times class 0's total weight; ``None`` for an empty class."""
    return tuple(
        factor * sum(sizes) / (2 * size) if size else None
        for factor, size in zip((1.0, weight_ratio), sizes)
    )


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    class_weights: Sequence[float | None],
    penalty: float = 1.0,
    initial_model: LogisticModel | None = None,
) -> LogisticModel:
    """Minimise the weighted sum of log losses plus ``penalty`` times half the sum of squared coefficients.

    The intercept is not penalised. ``df`` is scanned once per pass, so it should be materialized.
    """
    if None in class_weights:
        raise ValueError(f"The training rows must hold both classes of {label}")
    train_df = df.selectExpr(
        *[
            f"CAST({value} AS double) AS c{n}"
            for n, value in enumerate([*features, 1, label])
        ]
    )
    ridge = np.append(np.full(len(features), penalty), 0.0)

    def select_best(
        candidates: np.ndarray,
    ) -> tuple[np.ndarray, float, np.ndarray, np.ndarray]:
        sums = _sum_derivatives(train_df, candidates, np.array(class_weights))
        objectives = sums[:, -1, -1] + candidates**2 @ ridge / 2
        best = int(np.argmin(objectives))
        params, best_sums = candidates[best], sums[best]
        return (
            params,
            objectives[best],
            best_sums[:-1, -1] + ridge * params,
            best_sums[:-1, :-1] + np.diag(ridge),
        )

    initial_params = (
        [
            *(initial_model.coefficients[name] for name in features),
            initial_model.intercept,
        ]
        if initial_model
        else np.zeros(len(ridge))
    )
    params, objective, gradient, hessian = select_best(np.array([initial_params]))
    damping = 1.0
    for _ in range(MAX_ITERATIONS):
        step = damping * _solve_newton_step(hessian, gradient)
        if step @ gradient / 2 < _TOLERANCE:
            break
        trial = select_best(params - _STEP_LENGTHS[:, None] * step)
        if trial[1] < objective:
            (params, objective, gradient, hessian), damping = trial, 1.0
        else:
            damping /= 32
    else:
        log.warning(
            "The logistic fit stopped after %d iterations without converging",
            MAX_ITERATIONS,
        )
    return LogisticModel(dict(zip(features, params[:-1].tolist())), float(params[-1]))


def _solve_newton_step(hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Solve for the Newton step, scaling the Hessian to a unit diagonal as feature scales span orders of magnitude."""
    scale = 1 / np.sqrt(np.maximum(np.diag(hessian), np.finfo(float).eps))
    scaled_hessian = hessian * np.outer(scale, scale) + np.eye(len(scale)) * 1e-14
    return scale * np.linalg.solve(scaled_hessian, scale * gradient)


def _sum_derivatives(
    df: DataFrame, candidates: np.ndarray, class_weights: np.ndarray
) -> np.ndarray:
    """Return one matrix per candidate: the summed Hessian, plus a last column holding the gradient and then the loss."""
    shape = (len(candidates), candidates.shape[1] + 1, candidates.shape[1] + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            values = batch.to_tensor().to_numpy()
            inputs = values[:, :-1]
            labels = values[:, -1].astype(int)
            weights = class_weights[labels]
            signs = 1 - 2 * labels
            for total, candidate in zip(sums, candidates):
                neg_margins = signs * (inputs @ candidate)
                losses = np.logaddexp(0, neg_margins)
                errors = np.exp(neg_margins - losses)
                total[:-1, :-1] += (
                    inputs.T * (weights * errors * np.exp(-losses))
                ) @ inputs
                total[:-1, -1] += (weights * signs * errors) @ inputs
                total[-1, -1] += weights @ losses
        yield pa.record_batch([np.arange(sums.size), sums.ravel()], ["slot", "value"])

    totals = (
        df.mapInArrow(sum_partition, "slot bigint, value double")
        .groupBy("slot")
        .sum("value")
        .toArrow()
    )
    return totals.sort_by("slot")["sum(value)"].to_numpy().reshape(shape)
