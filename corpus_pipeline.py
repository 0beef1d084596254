"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes the Spark session, the previous stage's full output, and the data directory. All but the last return
the ``documents`` schema; extra input columns are ignored. Handling of nulls, duplicate rows and empty tables is
documented on each stage's operator.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.cli import main
from guestkeep.llm.jaccard_join import drop_near_copies
from guestkeep.llm.line_templates import drop_template_lines
from guestkeep.llm.mixing import mix_sources
from guestkeep.llm.packing import pack_sequences
from guestkeep.llm.quality import filter_by_quality_score
from guestkeep.llm.queries import train_quality_model, read_table, vocabulary_path
from guestkeep.llm.token_counts import count_tokens
from guestkeep.sources.scratch import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled documents in ``sf_dir``; drop null and blank texts."""
    return filter_by_quality_score(
        docs.select(DOCUMENT_COLUMNS), train_quality_model(spark, sf_dir)
    )


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that match recurring templates, and drop documents that become blank as a result."""
    cleaned = drop_template_lines(docs.select(DOCUMENT_COLUMNS))
    is_changed = F.col("dropped_lines") > 0
    cleaned = cleaned.withColumn(
        "n_chars", F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
    )
    return cleaned.where(~is_changed | F.col("text").rlike(r"\S")).select(
        DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return drop_near_copies(docs.select(DOCUMENT_COLUMNS), shingle_words=5, percent=80)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size. Copies keep their ``doc_id``."""
    return mix_sources(docs.select(DOCUMENT_COLUMNS)).select(DOCUMENT_COLUMNS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Count the tokens in each document copy and assign them to positions in training sequences."""
    return pack_sequences(
        count_tokens(docs.select("doc_id", "text"), vocabulary_path())
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", drop_recurring_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    sys.exit(main(offered={"Pipeline": (run,)}))
