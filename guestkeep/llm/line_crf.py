"""A linear-chain conditional random field (CRF) that labels each line of a document good or bad.

The score of a label sequence is the sum of its good lines' *emissions*, plus the *coupling* (transition score) for
each pair of adjacent lines with the same label. An emission is linear in the features of the current, previous and
next lines. With two labels, each forward or backward message is a single log-odds value.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from guestkeep.llm.batches import (
    classify_bytes,
    mix_hashes,
    sizes_to_offsets,
    parent_indices,
    segment_sums,
    to_utf8_buffers,
    words,
)

_LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _PUNCTUATION, _SYMBOL = _KINDS = range(7)
LINE_FEATURES = 15

# The log-odds that a document's label contributes to each of its lines, and the log-odds used for a hard label.
_DOCUMENT_EVIDENCE = 2.5
_CERTAIN = 30.0
# The prior favours good lines, so that a model trained without bad documents rejects nothing.
_PRIOR_LOG_ODDS = 2.0
_L2_PENALTY = 0.1


@dataclass(frozen=True)
class LineBatch:
    """The non-blank lines of a batch of documents, with their features, byte lengths and per-document line numbers."""

    features: np.ndarray
    lengths: np.ndarray
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> LineBatch:
        split = pc.split_pattern(texts, "\n")
        lines = pc.ascii_trim_whitespace(split.flatten())
        all_offsets = sizes_to_offsets(pc.list_value_length(split))
        non_blank_indices = np.flatnonzero(pc.binary_length(lines).to_numpy())
        offsets = np.searchsorted(non_blank_indices, all_offsets)
        lines = lines.take(non_blank_indices)
        doc_indices = parent_indices(np.diff(offsets))
        lengths = pc.binary_length(lines).to_numpy()
        return cls(
            _extract_features(lines, doc_indices),
            lengths,
            non_blank_indices - all_offsets[doc_indices],
            offsets,
        )


def _classify_char(character: str) -> int:
    if character in ".!?。…":
        return _STOP
    if character in ",;:'\"-()、，’“”«»":
        return _PUNCTUATION
    if character.isspace():
        return _SPACE
    char_classes = {
        "L": _UPPER if character.isupper() else _LOWER,
        "M": _LOWER,
        "N": _DIGIT,
    }
    return char_classes.get(unicodedata.category(character)[0], _SYMBOL)


def _extract_features(lines: pa.Array, doc_indices: np.ndarray) -> np.ndarray:
    """Extract character class ratios, lengths, repetition (within line and document) and first/last character flags."""
    data, offsets = to_utf8_buffers(lines)
    char_classes = classify_bytes(data, _classify_char)
    lengths = np.diff(offsets)
    n_lines = len(lines)
    bins = np.repeat(np.arange(n_lines) * len(_KINDS), lengths) + char_classes
    class_ratios = (
        np.bincount(bins, minlength=n_lines * len(_KINDS)).reshape(n_lines, len(_KINDS))
        / lengths[:, None]
    )

    hashes, word_offsets = words(lines)
    word_counts = np.diff(word_offsets)
    line_indices = parent_indices(word_counts)
    keys = line_indices.view(np.uint64) << 32 | hashes >> 32
    adjacent_repeats, repeats = (
        np.bincount(line_indices[1:], k[1:] == k[:-1], n_lines)
        for k in (keys, np.sort(keys))
    )
    line_hashes = segment_sums(hashes, word_offsets) + mix_hashes(
        doc_indices.view(np.uint64)
    )
    _, line_hash_ids, line_hash_counts = np.unique(
        line_hashes, return_inverse=True, return_counts=True
    )
    return np.column_stack(
        [
            np.sqrt(class_ratios),
            np.log(lengths) / 8,
            np.log(lengths / word_counts) / 3,
            adjacent_repeats / word_counts,
            repeats / word_counts,
            np.log(word_counts - repeats) / 6,
            line_hash_counts[line_hash_ids] > 1,
            char_classes[offsets[:-1]] == _UPPER,
            char_classes[offsets[1:] - 1] == _STOP,
        ]
    )


def add_context_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Concatenate a bias term and features for the current, previous and next lines, zero-padded at document boundaries."""
    current = np.column_stack([np.ones(len(features)), features])
    before = np.roll(current, 1, axis=0)
    after = np.roll(current, -1, axis=0)
    has_lines = np.diff(offsets) > 0
    before[offsets[:-1][has_lines]] = after[offsets[1:][has_lines] - 1] = 0
    return np.hstack([current, before, after])


def forward_backward(
    emissions: np.ndarray, coupling: float, offsets: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Return each line's marginal P(good), the expected count of equal adjacent labels, and the log partition function."""

    def compute_message(log_odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(log_odds + coupling, 0) - np.logaddexp(log_odds, coupling)

    forward = emissions.copy()
    backward = emissions.copy()
    first_lines = offsets[:-1]
    last_lines = offsets[1:] - 1
    step = 1
    has_next = np.ones(len(emissions), bool)
    has_next[last_lines[last_lines >= first_lines]] = False
    while (is_active := first_lines + step <= last_lines).any():
        first_lines = first_lines[is_active]
        last_lines = last_lines[is_active]
        forward[first_lines + step] += compute_message(forward[first_lines + step - 1])
        backward[last_lines - step] += compute_message(backward[last_lines - step + 1])
        step += 1

    left = forward[has_next]
    right = backward[np.flatnonzero(has_next) + 1]
    expected_agreements = _sigmoid(
        coupling + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
    ).sum()
    log_partition = (
        np.logaddexp(left, coupling).sum() + np.logaddexp(forward[~has_next], 0).sum()
    )
    return _sigmoid(forward + backward - emissions), expected_agreements, log_partition


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class LineCrf:
    """Emission ``weights`` for the columns of :func:`add_context_features`, and the ``coupling``. Both are JSON-serializable."""

    weights: list[float]
    coupling: float

    def good_chances(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return forward_backward(
            add_context_features(features, offsets) @ self.weights,
            self.coupling,
            offsets,
        )[0]

    @classmethod
    def fit(
        cls, features: np.ndarray, offsets: np.ndarray, is_good: np.ndarray
    ) -> LineCrf:
        """Fit the model from document-level labels.

        A bad document can contain good lines and vice versa. Each line is therefore first pseudo-labelled independently,
        with the document's label as soft evidence that strong features can override. The CRF is fitted to those labels.
        """
        inputs = add_context_features(features, offsets)
        line_inputs = inputs[:, : LINE_FEATURES + 1]
        singleton_offsets = np.arange(len(inputs) + 1)
        evidence = np.repeat(
            np.where(is_good, _DOCUMENT_EVIDENCE, -_DOCUMENT_EVIDENCE), np.diff(offsets)
        )
        line_is_good = (
            line_inputs
            @ _fit_max_likelihood(line_inputs, singleton_offsets, evidence)[:-1]
            + evidence
            > 0
        )
        *weights, coupling = _fit_max_likelihood(
            inputs, offsets, np.where(line_is_good, _CERTAIN, -_CERTAIN)
        ).tolist()
        return cls(weights, coupling)


def _fit_max_likelihood(
    inputs: np.ndarray, offsets: np.ndarray, evidence: np.ndarray
) -> np.ndarray:
    """Fit the weights and coupling by maximum conditional likelihood, given each line's label as log-odds ``evidence``."""
    prior = np.zeros(inputs.shape[1] + 1)
    prior[0] = _PRIOR_LOG_ODDS

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = inputs @ params[:-1]
        free, clamped = (
            forward_backward(scores, params[-1], offsets)
            for scores in (emissions, emissions + evidence)
        )
        gradient = np.append(
            (free[0] - clamped[0]) @ inputs, free[1] - clamped[1]
        ) + _L2_PENALTY * (params - prior)
        return (
            free[2] - clamped[2] + _L2_PENALTY * np.square(params - prior).sum() / 2,
            gradient,
        )

    hessian = np.eye(len(prior)) * _L2_PENALTY
    hessian[:-1, :-1] += inputs.T @ inputs / 4
    hessian[-1, -1] += len(inputs) / 4
    return _minimise(loss_and_gradient, prior, np.linalg.inv(hessian))


def _minimise(
    loss_and_gradient: Callable,
    params: np.ndarray,
    inv_hessian: np.ndarray,
    max_steps: int = 200,
) -> np.ndarray:
    """Minimise the loss with BFGS, starting from ``params`` and an initial estimate of the inverse Hessian."""
    loss, gradient = loss_and_gradient(params)
    for _ in range(max_steps):
        step = -inv_hessian @ gradient
        if -(gradient @ step) < 1e-3:
            break
        while (trial := loss_and_gradient(params + step))[0] > loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        gradient_delta = trial[1] - gradient
        if (curvature := gradient_delta @ step) > 1e-12:
            projection = (
                np.eye(len(params)) - np.outer(step, gradient_delta) / curvature
            )
            inv_hessian = (
                projection @ inv_hessian @ projection.T
                + np.outer(step, step) / curvature
            )
        params, (loss, gradient) = params + step, trial
    return params
