"""Exact deduplication by progressive refinement, in SQL functions only.

Texts are grouped by length, and those that aren't alone then by a hash of their first characters. Only texts that
still have company are read again for a digest of their whole content. No text is shuffled, only these short keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestkeep.llm.columns import (
    DOC_KEY_COLUMNS,
    MAX_ID,
    pack_row,
    doc_key_columns,
    collapse_whitespace,
    unpack_row,
    text_or_empty,
)
from guestkeep.llm.selection import drop_duplicate_rows, row_hash, find_duplicate_keys
from guestkeep.operators.joins import lookup_join
from guestkeep.operators.key_filters import prefilter_by_keys, not_named_by
from guestkeep.sources.scratch import materialize, short_lived_tables

PREFIX_CHARS = 64


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    prefix_chars: int = PREFIX_CHARS,
) -> DataFrame:
    """Each row of ``docs``, without its text, with ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal if they are identical once every run of ASCII white space is one space; null counts as empty, and
    a text of any length is compared whole. Of equal texts exactly one row is ``kept``: that with the smallest id,
    which is the group's ``keep_id``. A null id comes last. A repeated row counts each time and is kept once. Other
    columns pass through unless a result has their name, and no rows give no rows.
    """
    keyed, hashed = _group_duplicates(docs, id_column, text_column, prefix_chars)
    verdict = {"keep_id": F.col("id"), "group_size": F.lit(1), "chosen": F.lit(True)}
    alone = not_named_by(keyed, hashed, ["id"]).withColumns(verdict)
    return unpack_row(
        hashed.select("row", *verdict).union(alone.select("row", *verdict)),
        keep_id=F.nullif(F.col("keep_id"), F.lit(MAX_ID)),
        group_size=F.col("group_size"),
        kept=F.col("chosen"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    prefix_chars: int = PREFIX_CHARS,
) -> DataFrame:
    """The rows that :func:`find_exact_copies` keeps, unchanged."""
    _, hashed = _group_duplicates(
        docs.select(id_column, text_column), id_column, text_column, prefix_chars
    )
    return drop_duplicate_rows(
        docs,
        materialize(find_duplicate_keys(hashed.where("group_size > 1"))),
        id_column,
        text_column,
    )


def _group_duplicates(
    docs: DataFrame, id_column: str, text_column: str, prefix_chars: int
) -> tuple[DataFrame, DataFrame]:
    """All rows with their short keys, and the survivors with ``keep_id``, ``group_size`` and who is ``chosen``."""
    text = F.col("text")
    own = F.struct(*DOC_KEY_COLUMNS, row_hash(), "place")
    rows = docs.select(
        pack_row(),
        *doc_key_columns(id_column, text_column),
        collapse_whitespace(text_or_empty(text_column)).alias("text"),
    )
    rows = rows.withColumn("row", F.col("row").dropFields(text_column))
    keyed = rows.select(
        "id", "row", F.octet_length(text), F.xxhash64(F.left(text, F.lit(prefix_chars)))
    )
    keyed = materialize(keyed.toDF("id", "row", "length", "prefix_hash"))
    with short_lived_tables() as keep:
        # A Bloom filter picks the survivors out of the scan. Its false alarms are hashed too, and end up alone.
        survivors = prefilter_by_keys(
            rows, materialize(_find_duplicate_candidates(keyed.drop("row"))), ["id"]
        )
        # The place tells apart even rows that are equal in every column.
        marks = {
            "digest": F.unhex(F.sha2(text, 256)),
            "place": F.monotonically_increasing_id(),
        }
        hashed = materialize(survivors.withColumns(marks).drop("text"))
        groups = hashed.groupBy("digest").agg(
            F.min(own).alias("first"), F.count("*").alias("group_size")
        )
        members = lookup_join(
            hashed, groups, ["digest"], "inner", spread_by="place"
        ).drop("digest")
        members = members.withColumns(
            {
                "keep_id": F.col("first.id"),
                "chosen": F.col("place") == F.col("first.place"),
            }
        )
        return keyed, keep(members.drop("first", "place"))


def _find_duplicate_candidates(keyed: DataFrame) -> DataFrame:
    """The ``id`` of each text that shares both its length and its first characters with another.

    Few texts have a length of their own, and few share their prefix too, so each step lists the rarer kind.
    """
    keys = ["length", "prefix_hash"]
    lone = (
        keyed.groupBy("length")
        .agg(F.min("id").alias("id"), F.count("*").alias("texts"))
        .where("texts = 1")
    )
    accompanied = not_named_by(keyed, materialize(lone), ["length", "id"])
    shared = materialize(accompanied.groupBy(keys).count().where("count > 1"))
    return lookup_join(
        prefilter_by_keys(keyed, shared, keys),
        shared,
        keys,
        "left_semi",
        spread_by="id",
    ).select("id")
