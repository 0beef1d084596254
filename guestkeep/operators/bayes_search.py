"""Bayesian optimisation for hyperparameter searches where each trial requires a model fit."""

from __future__ import annotations

from statistics import NormalDist

import numpy as np

_CANDIDATES = 2048
_LENGTH_SCALE = 0.4
_NOISE = 1e-6


def latin_hypercube(
    num_samples: int, dimensions: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw a Latin hypercube sample from the unit cube for the initial trials."""
    return np.column_stack(
        [(rng.permutation(num_samples) + 0.5) / num_samples for _ in range(dimensions)]
    )


def propose_trials(
    trials: np.ndarray, losses: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the ``count`` points in the unit cube with the highest expected improvement under a Gaussian process.

    Each proposal's predicted loss is treated as observed before choosing the next, so the trials can run in parallel.
    """
    normal = NormalDist()
    candidates = rng.random((_CANDIDATES, trials.shape[1]))
    scaled_losses = (losses - losses.mean()) / (losses.std() or 1.0)
    for _ in range(count):
        covariance = _matern_kernel(trials, candidates)
        weights = np.linalg.solve(
            _matern_kernel(trials, trials) + _NOISE * np.eye(len(trials)), covariance
        )
        mean = scaled_losses @ weights
        std = np.sqrt(np.maximum(1 - (covariance * weights).sum(axis=0), _NOISE))
        improvement = std * [
            z * normal.cdf(z) + normal.pdf(z)
            for z in (scaled_losses.min() - mean) / std
        ]
        best = int(np.argmax(improvement))
        trials, scaled_losses = np.vstack([trials, candidates[best]]), np.append(
            scaled_losses, mean[best]
        )
        candidates = np.delete(candidates, best, axis=0)
    return trials[-count:]


def _matern_kernel(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute the Matern 5/2 kernel matrix between two sets of points."""
    scaled_distance = (
        np.sqrt(5) * np.linalg.norm(x[:, None] - y, axis=2) / _LENGTH_SCALE
    )
    return (1 + scaled_distance + scaled_distance**2 / 3) * np.exp(-scaled_distance)
