"""Helpers for building literal expressions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def number_array(values: Iterable[float], element_type: str = "double") -> Column:
    """Build a non-empty array literal as one expression; ``lit`` creates one per element, which slows planning."""
    return F.split(F.lit(" ".join(map(repr, values))), " ").cast(
        f"array<{element_type}>"
    )


def string_array(values: Iterable[str]) -> Column:
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def sql_text(text: str) -> str:
    """Return ``text`` as a SQL string expression, hex-encoded so that it needs no escaping."""
    return f"string(X'{text.encode().hex()}')"
