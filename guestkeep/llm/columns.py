"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import operator
import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentinel for null IDs in comparisons, so that those rows sort last.
MAX_ID = 2**63 - 1
# Names of the columns returned by `doc_key_columns`.
DOC_KEY_COLUMNS = ["id", "variant"]

# Matches runs of ASCII whitespace, except single spaces, where replacement would be a no-op.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def valid_utf8_text(column: str) -> Column:
    """Like :func:`text_or_empty`, but replace invalid UTF-8 with U+FFFD so that Python can decode the text."""
    return F.make_valid_utf8(text_or_empty(column))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with one space. Most texts take a fast path that skips the regex."""
    text = F.replace(text, F.lit("\n"), F.lit(" "))
    needs_regex = reduce(operator.or_, map(text.contains, ["  ", *"\t\v\f\r"]))
    return F.when(
        needs_regex, F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")
    ).otherwise(text)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark might otherwise re-evaluate it per array element."""
    return F.transform(F.array(value), body)[0]


def doc_key_columns(id_column: str, text_column: str) -> list[Column]:
    """Return ``id`` and ``variant``: a non-null composite join key that distinguishes texts sharing an ID."""
    return [
        F.coalesce(F.col(id_column).cast("long"), F.lit(MAX_ID)).alias("id"),
        F.xxhash64(text_or_empty(text_column)).alias("variant"),
    ]


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, /, **results: Column) -> DataFrame:
    """Expand the struct built by :func:`pack_row` and append ``results``, replacing any columns of the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    columns.update(
        {name.lower(): result.alias(name) for name, result in results.items()}
    )
    return df.select(*columns.values())
