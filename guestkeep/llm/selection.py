"""Apply deduplication results to a document table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestkeep.llm.columns import DOC_KEY_COLUMNS, pack_row, doc_key_columns, unpack_row
from guestkeep.operators.key_filters import prefilter_by_keys, not_named_by
from guestkeep.sources.scratch import materialize


def row_hash() -> Column:
    """Hash the packed row as a deterministic tiebreaker between rows with the same id and text."""
    return F.xxhash64(F.col("row").cast("string")).alias("row_hash")


def find_duplicate_keys(members_df: DataFrame) -> DataFrame:
    """Return the document keys that have rows to drop. A ``chosen`` key keeps one row; any other key keeps none."""
    key_stats_df = members_df.groupBy(DOC_KEY_COLUMNS).agg(
        F.max("chosen").alias("chosen"), F.count("*").alias("rows")
    )
    return key_stats_df.where("NOT chosen OR rows > 1").drop("rows")


def drop_duplicate_rows(
    docs_df: DataFrame, duplicate_keys_df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Drop the duplicates identified by ``duplicate_keys_df``, the output of :func:`find_duplicate_keys`.

    A Bloom filter identifies most retained documents during the scan, so their texts aren't shuffled. Map-side
    aggregation reduces any number of copies of a row to one per task before the shuffle.
    """
    keyed_df = docs_df.select(pack_row(), *doc_key_columns(id_column, text_column))
    chosen_keys_df = materialize(duplicate_keys_df.where("chosen"))
    deduped_df = (
        prefilter_by_keys(keyed_df, chosen_keys_df, DOC_KEY_COLUMNS)
        .groupBy(DOC_KEY_COLUMNS)
        .agg(F.min_by("row", row_hash()).alias("row"))
    )
    return unpack_row(not_named_by(keyed_df, duplicate_keys_df, DOC_KEY_COLUMNS)).union(
        unpack_row(deduped_df.join(chosen_keys_df, DOC_KEY_COLUMNS, "left_semi"))
    )
