"""A mixture-of-unigrams topic model: each short document has one topic, and a topic is a distribution over words.

The model is fitted by expectation-maximisation, with a full scan per iteration. Expected counts are accumulated as
fixed-point integers, so the result does not depend on how the documents are partitioned.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Scale factor for storing a document's topic responsibilities as integers.
FIXED_POINT_SCALE = 2**16
_WORD_PRIOR = 0.05
_STARTING_SPREAD = 0.3


@dataclass(frozen=True)
class WordMixture:
    """Log topic priors and per-topic log word probabilities over the sorted word IDs in ``numbers``."""

    numbers: np.ndarray
    log_chances: np.ndarray
    log_shares: np.ndarray

    def occurrences(self, docs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and vocabulary index of each in-vocabulary word, given lists of word IDs."""
        word_ids = docs.flatten().to_numpy()
        doc_indices = np.repeat(np.arange(len(docs)), pc.list_value_length(docs))
        in_vocab = np.isin(word_ids, self.numbers)
        return doc_indices[in_vocab], np.searchsorted(self.numbers, word_ids[in_vocab])

    def memberships(
        self, doc_indices: np.ndarray, vocab_indices: np.ndarray, num_docs: int
    ) -> np.ndarray:
        """Return each document's topic responsibilities, scaled by :data:`FIXED_POINT_SCALE`.

        A document with no in-vocabulary words gets all zeros.
        """
        scores = self.log_shares + np.column_stack(
            [
                np.bincount(doc_indices, log_probs[vocab_indices], num_docs)
                for log_probs in self.log_chances
            ]
        )
        weights = np.exp(scores - scores.max(axis=1, keepdims=True))
        has_words = np.bincount(doc_indices, minlength=num_docs)[:, None] > 0
        return np.rint(
            weights / weights.sum(axis=1, keepdims=True) * FIXED_POINT_SCALE * has_words
        ).astype(np.int64)


def fit_word_mixture(
    docs_df: DataFrame, vocab: np.ndarray, topics: int, steps: int, seed: int
) -> WordMixture:
    """Fit the model to the table ``docs_df``, whose ``words`` column lists word IDs. IDs not in ``vocab`` are ignored."""
    initial_log_probs = np.random.default_rng(seed).normal(
        0, _STARTING_SPREAD, (topics, len(vocab))
    )
    mixture = WordMixture(vocab, initial_log_probs, np.zeros(topics))
    for _ in range(steps if len(vocab) else 0):
        counts = _expected_counts(docs_df, mixture) / FIXED_POINT_SCALE + _WORD_PRIOR
        word_counts = counts[:, :-1]
        doc_counts = counts[:, -1]
        mixture = WordMixture(
            vocab,
            np.log(word_counts / word_counts.sum(axis=1, keepdims=True)),
            np.log(doc_counts / doc_counts.sum()),
        )
    return mixture


def _expected_counts(docs_df: DataFrame, mixture: WordMixture) -> np.ndarray:
    """Return each topic's fixed-point expected word counts, with its expected document count in the last column."""
    shape = len(mixture.log_shares), len(mixture.numbers) + 1

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(shape, np.int64)
        for batch in batches:
            doc_indices, vocab_indices = mixture.occurrences(batch["words"])
            for topic, responsibilities in enumerate(
                mixture.memberships(doc_indices, vocab_indices, len(batch)).T
            ):
                np.add.at(
                    partial_counts[topic], vocab_indices, responsibilities[doc_indices]
                )
                partial_counts[topic, -1] += responsibilities.sum()
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(partial_counts),
                "parts": partial_counts[partial_counts != 0],
            }
        )

    counts_df = (
        docs_df.select("words")
        .mapInArrow(accumulate_counts, "cell bigint, parts bigint")
        .groupBy("cell")
        .agg(F.sum("parts"))
    )
    flat_indices, counts = (column.to_numpy() for column in counts_df.toArrow().columns)
    return np.bincount(flat_indices, counts, shape[0] * shape[1]).reshape(shape)
