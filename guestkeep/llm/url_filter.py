"""Allow or block URLs by host and path, without joining the pages to the rules.

Each URL has a few candidate rule keys: a suffix of its host followed by a prefix of its path. The candidate keys of
all pages form the universe of a Bloom filter cascade (:mod:`guestkeep.llm.bloom_cascade`), which identifies exactly
which of them are rules. A second cascade, over the rules, identifies the block rules. Pages are only scanned, so skew
towards a single host adds no cost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestkeep.functions.literals import number_array
from guestkeep.llm.batches import parent_indices
from guestkeep.llm.bloom_cascade import MAX_CASCADE_BYTES, build_cascade, fingerprints
from guestkeep.llm.columns import ascii_lower, pack_row, unpack_row, valid_utf8_text
from guestkeep.session import collect_at_most, run_concurrently
from guestkeep.sources.scratch import materialize, short_lived_tables

ALLOW, BLOCK = "allow", "block"
# Maximum number of distinct rule shapes, i.e. (host label count, path length) pairs.
MAX_RULE_SHAPES = 20_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = ALLOW,
    url_column: str = "url",
    max_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` (its host and path, or null) and the ``verdict`` to ``pages_df``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path continues
    up to ``?`` or ``#``, with no length limit. Both are empty if the URL is null or has no ``://``. Every row is
    classified, including duplicates. Other columns are preserved unless an output column has the same name. Empty
    input gives empty output.

    ``rules_df`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains if its path
    is a prefix of the URL's; a null or empty path matches any. The longest match wins, with ties going to the longer
    host, and a rule listed with both verdicts blocks. Unmatched URLs get the ``default`` verdict. Raises ``ValueError``
    for a rule with no host, an unknown verdict or a non-empty path that doesn't start with ``/``.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default must be {ALLOW} or {BLOCK}")
    host, path = (
        F.regexp_extract(valid_utf8_text(url_column), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed_df = pages_df.select(
        pack_row(), ascii_lower(host).alias("host"), path.alias("path")
    )
    with short_lived_tables():
        rules_df = materialize(_validate_rules(rules_df))
        shapes = collect_at_most(
            rules_df.select("labels", "path_chars").distinct(),
            MAX_RULE_SHAPES,
            "shapes of rules",
        )
        rule_cascade, block_cascade = run_concurrently(
            pages_df.sparkSession,
            lambda: build_cascade(
                rules_df,
                parsed_df.select(F.explode(_candidate_rule_keys(shapes)).alias("key")),
                max_bytes,
            ),
            lambda: build_cascade(
                rules_df.where(F.col("verdict") == BLOCK), rules_df, max_bytes
            ),
        )

    @F.arrow_udf("rule string, verdict string")
    def match_rules_udf(keys: pa.Array) -> pa.Array:
        flat_keys = keys.flatten()
        row_indices = parent_indices(pc.list_value_length(keys).to_numpy())
        key_fingerprints = fingerprints(flat_keys)
        match_indices = np.flatnonzero(rule_cascade.contains(key_fingerprints))
        longest_first = match_indices[
            np.argsort(
                -pc.utf8_length(flat_keys).to_numpy()[match_indices], kind="stable"
            )
        ]
        matched_rows, first_indices = np.unique(
            row_indices[longest_first], return_index=True
        )
        best_matches = np.full(len(keys), -1)
        is_blocked = np.full(len(keys), default == BLOCK)
        best_matches[matched_rows] = longest_first[first_indices]
        is_blocked[matched_rows] = block_cascade.contains(
            key_fingerprints[best_matches[matched_rows]]
        )
        rule = flat_keys.take(pa.array(best_matches, mask=best_matches < 0))
        return pa.StructArray.from_arrays(
            [rule, pc.if_else(is_blocked, BLOCK, ALLOW)], ["rule", "verdict"]
        )

    # Mark the UDF nondeterministic so a downstream filter on the verdict doesn't make Spark evaluate it twice.
    classified_df = parsed_df.withColumn(
        "keys", _candidate_rule_keys(shapes)
    ).withColumn("decision", match_rules_udf.asNondeterministic()("keys"))
    output_columns = {
        "host": "host",
        "path": "path",
        "rule": "decision.rule",
        "verdict": "decision.verdict",
    }
    return unpack_row(
        classified_df,
        **{name: F.col(source) for name, source in output_columns.items()},
    )


def _validate_rules(rules_df: DataFrame) -> DataFrame:
    """Validate the rules and return each one's ``key``, ``verdict`` and shape (host ``labels`` and ``path_chars``)."""
    host = ascii_lower(valid_utf8_text("host"))
    path = valid_utf8_text("path")
    is_valid = (
        host.rlike(r"\A[^/]+\z")
        & path.rlike(r"\A(/|\z)")
        & F.col("verdict").isin(ALLOW, BLOCK)
    )
    if (
        invalid_rules := rules_df.where(~is_valid.eqNullSafe(True))
        .select("host", "path", "verdict")
        .take(1)
    ):
        raise ValueError(f"{invalid_rules[0].asDict()} is not a valid rule")
    label_count = F.size(F.split(host, r"\.")).alias("labels")
    path_length = F.length(path).alias("path_chars")
    return rules_df.select(
        F.concat(host, path).alias("key"), "verdict", label_count, path_length
    )


def _candidate_rule_keys(shapes: list[tuple[int, int]]) -> Column:
    """Build the rule key that would match the URL for each rule shape, longer hosts first.

    A URL with fewer host labels or a shorter path than the shape produces a shorter key, which still matches it.
    """
    shapes = sorted(shapes or [(1, 0)], reverse=True)
    label_counts, path_lengths = (number_array(sizes, "int") for sizes in zip(*shapes))

    def build_key(url: Column, shape: Column) -> Column:
        host_suffix = F.call_function(
            "substring_index", url["host"], F.lit("."), -shape["labels"]
        )
        return F.concat(host_suffix, F.left(url["path"], shape["chars"]))

    urls = F.array_repeat(F.struct("host", "path"), len(shapes))
    return F.array_distinct(
        F.zip_with(
            urls,
            F.arrays_zip(label_counts.alias("labels"), path_lengths.alias("chars")),
            build_key,
        )
    )
