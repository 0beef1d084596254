"""Score documents by the fraction of their text that is in good-quality lines.

The line model (:mod:`guestkeep.llm.line_crf`) is fitted on a bounded sample of labelled documents. Scoring takes one
pass over the corpus without a shuffle and depends only on the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestkeep.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    iter_text_slices,
)
from guestkeep.llm.columns import pack_row, unpack_row, valid_utf8_text
from guestkeep.llm.line_crf import LINE_FEATURES, LineCrf, LineBatch
from guestkeep.sources.scratch import materialize

MAX_TRAINING_DOCUMENTS = 5_000
MAX_TRAINING_LINES = 200_000
GOOD_SCORE = 0.7


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lines: int = MAX_TRAINING_LINES,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> LineCrf:
    """Fit the line model to the documents that ``labels`` marks as good (1) or bad (0).

    Training uses a reproducible random sample of whole documents: at most ``max_documents``, with at most ``max_lines``
    non-blank lines in total. Rows with a null id, null label or blank text are ignored, and an id with both labels
    counts as bad. If there is no labelled text, the model classifies every line as good.
    """
    doc_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
    ).dropna()
    doc_labels = (
        doc_labels.groupBy("id")
        .agg(F.min("label").alias("label"))
        .withColumn("draw", F.xxhash64("id"))
    )
    sampled_labels = F.broadcast(doc_labels.orderBy("draw").limit(max_documents))

    def extract_slice_features(texts: pa.Array) -> pa.Array:
        lines = LineBatch.of_texts(texts)
        return to_list_array(lines.features.ravel(), lines.offsets * LINE_FEATURES)

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                extract_slice_features(texts[row_slice])
                for row_slice in iter_text_slices(texts)
            ]
        )

    texts = docs.select(
        F.col(id_column).alias("id"), valid_utf8_text(text_column).alias("text")
    ).join(sampled_labels, "id")
    sample = materialize(
        texts.select("draw", "label", extract_features("text").alias("features"))
    )
    sample = sample.withColumn("lines", F.size("features") / LINE_FEATURES).where(
        F.col("lines") <= max_lines
    )
    line_counts = (
        sample.groupBy("draw")
        .agg(F.sum("lines").alias("lines"))
        .toArrow()
        .sort_by("draw")
    )
    if (
        cutoff_index := np.searchsorted(
            np.cumsum(line_counts["lines"].to_numpy()), max_lines, side="right"
        )
    ) < len(line_counts):
        sample = sample.where(F.col("draw") < line_counts["draw"][cutoff_index].as_py())

    sample = sample.toArrow().sort_by("draw")
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, LINE_FEATURES)
    return LineCrf.fit(
        features,
        sizes_to_offsets(sample["lines"].to_numpy()),
        sample["label"].to_numpy() == 1,
    )


def score_quality(
    docs: DataFrame, model: LineCrf, text_column: str = "text"
) -> DataFrame:
    """Return ``docs`` with a ``score`` from 0 to 1 and ``bad_lines``, the zero-based indices of lines labelled bad.

    The score is the length-weighted mean of each non-blank line's marginal probability of being good. Null or blank
    texts score 0, and texts are never truncated. Every row is scored, including duplicates. Other columns pass
    through unless an output column has the same name. Empty input gives empty output.
    """

    def score_slice(texts: pa.Array) -> pa.Array:
        lines = LineBatch.of_texts(texts)
        good_probs = model.good_chances(lines.features, lines.offsets)
        doc_indices = parent_indices(np.diff(lines.offsets))
        good_lengths, total_lengths = (
            np.bincount(doc_indices, weights, len(texts))
            for weights in (good_probs * lines.lengths, lines.lengths)
        )
        bad_indices = np.flatnonzero(good_probs < 0.5)
        bad_lines = to_list_array(
            lines.numbers[bad_indices].astype(np.int32),
            np.searchsorted(bad_indices, lines.offsets),
        )
        return pa.StructArray.from_arrays(
            [good_lengths / np.maximum(total_lengths, 1), bad_lines],
            ["score", "bad_lines"],
        )

    @F.arrow_udf("score double, bad_lines array<int>")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [score_slice(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    # Mark the UDF as nondeterministic so a downstream filter on the score doesn't make Spark evaluate it twice.
    scored = docs.select(
        pack_row(),
        score_texts.asNondeterministic()(valid_utf8_text(text_column)).alias("quality"),
    )
    return unpack_row(
        scored, score=F.col("quality.score"), bad_lines=F.col("quality.bad_lines")
    )


def filter_by_quality_score(
    docs: DataFrame,
    model: LineCrf,
    min_score: float = GOOD_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``min_score``, unchanged."""
    scored = score_quality(
        docs.select(pack_row(), F.col(text_column).alias("text")), model
    )
    return unpack_row(scored.where(F.col("score") >= min_score))
