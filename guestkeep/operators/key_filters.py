"""Filter a large table by the keys of a much smaller batch without shuffling the table.

Spark broadcasts a small batch automatically. A larger batch is first reduced to a fixed-size Bloom filter that is
applied during the table scan, so only true matches and a few false positives reach the exact join. The whole table
is shuffled only if the batch is too large for the Bloom filter.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestkeep.operators.joins import estimated_bytes, is_broadcastable, key_hash

# Maximum number of 64-bit words in the Bloom filter table, enough for tens of millions of keys.
SIEVE_WORDS = 2**21
MAX_BLOOM_INPUT_BYTES = 2**30
_BITS_PER_KEY = 3
MAX_IN_LIST_VALUES = 256


def build_pushdown_filter(values_df: DataFrame) -> Column:
    """Build a predicate that accepts every value in the single-column ``values_df``, on the column of the same name.

    A small set of values becomes an IN list, so the scan can skip files and row groups that contain none of them.
    A larger set would match most files and row groups anyway, so the predicate is then always true.
    """
    values = [value for (value,) in values_df.distinct().take(MAX_IN_LIST_VALUES + 1)]
    return (
        F.col(values_df.columns[0]).isin(values)
        if len(values) <= MAX_IN_LIST_VALUES
        else F.lit(True)
    )


def named_by(table: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``table`` whose key is in ``batch`` (semi join). Assumes ``table`` has few rows per key."""
    candidates = (
        _apply_bloom_filter(table, batch, keys, "left_semi")
        if _should_use_bloom_filter(batch, keys)
        else table
    )
    return _join_on_keys(candidates, batch, keys, "left_semi")


def not_named_by(table: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``table`` whose key is not in ``batch`` (anti join), the complement of :func:`named_by`."""
    if not _should_use_bloom_filter(batch, keys):
        return _join_on_keys(table, batch, keys, "left_anti")
    false_positives = _join_on_keys(
        _apply_bloom_filter(table, batch, keys, "left_semi"), batch, keys, "left_anti"
    )
    return false_positives.unionByName(
        _apply_bloom_filter(table, batch, keys, "left_anti")
    )


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the rows whose key is in ``batch``. ``table`` is never shuffled, so hot keys are safe.

    Small batches also use a Bloom filter, so a small test run exercises the same query plan as a large run. Duplicate
    keys on either side never cause a row to be emitted twice.
    """
    return (
        _apply_bloom_filter(table, batch, keys, "left_semi")
        if _fits_bloom_filter(batch, keys)
        else table
    )


def _should_use_bloom_filter(batch: DataFrame, keys: Sequence[str]) -> bool:
    return not is_broadcastable(batch.select(*keys)) and _fits_bloom_filter(batch, keys)


def _fits_bloom_filter(batch: DataFrame, keys: Sequence[str]) -> bool:
    return estimated_bytes(batch.select(*keys)) <= MAX_BLOOM_INPUT_BYTES


def _join_on_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return table.join(batch.select(*keys).distinct(), list(keys), how)


def _apply_bloom_filter(
    table: DataFrame, batch: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Semi- or anti-join ``table`` against a Bloom filter of the keys in ``batch``.

    The low bits of a key's hash select a word, and the high bits select a few bit positions within it.
    """
    hashed_key = key_hash(keys, typed_as=table)
    # The word and mask are non-nullable, so Spark doesn't add a null check that would recompute the keys.
    positions = [
        F.shiftrightunsigned(hashed_key, 58 - 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]
    word_index = F.coalesce(F.pmod(hashed_key, F.lit(SIEVE_WORDS)), F.lit(0))
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = F.broadcast(
        batch.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    probe = table.withColumns({"_own_word": word_index, "_mask": mask})
    return probe.join(
        bloom_filter, F.expr("_own_word = _word AND _bits & _mask = _mask"), how
    ).drop("_own_word", "_mask")
