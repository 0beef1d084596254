"""Skew-resistant joins between a fact table and a lookup table with one row per key."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestkeep.functions.literals import number_array
from guestkeep.session import shuffle_partitions

MAX_INLINED_SETTINGS = 32
# Columns added by `salt_hot_keys`: the key's salt bucket count and the row's salt.
WAYS, SALT = "_ways", "_salt"

_SAMPLE_FRACTION = 0.01
# A key is hot if its rows alone would exceed this fraction of an average shuffle partition.
_HOT_PARTITION_SHARE = 0.25
# A compressed input split expands to many times its size in hash tables, so divide it among several tasks.
_TASKS_PER_SPLIT = 8


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: str | Column,
) -> DataFrame:
    """Perform ``facts.join(lookup, keys, how)`` without sending all rows of a hot key to one task.

    A lookup within the broadcast threshold is left for Spark to broadcast. Otherwise, each hot key's fact rows are
    salted across several tasks by ``spread_by``, which should vary between those rows, and only the hot keys'
    lookup rows are replicated. ``how`` must be ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup join can't be {how!r}")
    hot_keys = {} if is_broadcastable(lookup) else find_hot_keys(facts, keys)
    if not hot_keys:
        return facts.join(lookup, list(keys), how)

    salted_facts, replicated_lookup = _salt_join_sides(
        facts, lookup, keys, hot_keys, spread_by
    )
    return (
        salted_facts.drop(WAYS).join(replicated_lookup, [*keys, SALT], how).drop(SALT)
    )


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str | Column
) -> DataFrame:
    """Inner-join fact and lookup table scans, keeping each salt bucket (see :func:`salt_hot_keys`) in one partition.

    Grouping the result by key and :data:`SALT` needs no further shuffle. Nothing is broadcast and the partition count
    scales with the input, so memory per task stays bounded.
    """
    num_splits = max(df.rdd.getNumPartitions() for df in (facts, lookup))
    num_partitions = max(
        shuffle_partitions(facts.sparkSession), num_splits * _TASKS_PER_SPLIT
    )
    if hot_keys := find_hot_keys(facts, keys, num_partitions):
        facts, lookup = _salt_join_sides(facts, lookup, keys, hot_keys, spread_by)
    else:
        facts = facts.withColumns({WAYS: F.lit(1), SALT: F.lit(0)})
    join_keys = [*keys, SALT] if hot_keys else list(keys)
    return facts.repartition(num_partitions, *join_keys).join(
        lookup.repartition(num_partitions, *join_keys).hint("shuffle_hash"), join_keys
    )


def sort_merge_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join for two tables that both grow with key cardinality and must not be broadcast.

    Spark estimates table size from compressed data. A few megabytes of Parquet can hold millions of keys, whose hash
    table takes hundreds of megabytes on the driver, where every broadcast is built.
    """
    return left.join(right.hint("merge"), key, how)


def salt_hot_keys(
    df: DataFrame, keys: Sequence[str], spread_by: str | Column
) -> DataFrame:
    """Salt hot keys by ``spread_by`` so that each bucket (rows with the same key and :data:`SALT`) fits in one task.

    :data:`WAYS` holds the number of salt buckets for the row's key, which is 1 unless the key is hot.
    """
    if hot_keys := find_hot_keys(df, keys):
        return _with_salt(
            _with_salt_bucket_count(df, key_hash(keys, typed_as=df), hot_keys),
            spread_by,
        )
    return df.withColumns({WAYS: F.lit(1), SALT: F.lit(0)})


def _salt_join_sides(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: dict[int, int],
    spread_by: str | Column,
) -> tuple[DataFrame, DataFrame]:
    salted_facts = _with_salt(
        _with_salt_bucket_count(facts, key_hash(keys, typed_as=facts), hot_keys),
        spread_by,
    )
    lookup_with_counts = _with_salt_bucket_count(
        lookup, key_hash(keys, typed_as=facts), hot_keys
    )
    return salted_facts, lookup_with_counts.withColumn(
        SALT, F.explode(F.sequence(F.lit(0), F.col(WAYS) - 1))
    ).drop(WAYS)


def _with_salt_bucket_count(
    df: DataFrame, hashed_key: Column, hot_keys: dict[int, int]
) -> DataFrame:
    # Safe to broadcast: there are at most four hot keys per shuffle partition, regardless of data size.
    count_map = F.map_from_arrays(
        number_array(hot_keys, "bigint"), number_array(hot_keys.values(), "int")
    )
    bucket_counts = F.broadcast(
        df.sparkSession.range(0, 1, 1, 1).select(
            F.explode(count_map).alias("_key_hash", WAYS)
        )
    )
    return (
        df.join(bucket_counts, hashed_key == F.col("_key_hash"), "left")
        .fillna({WAYS: 1})
        .drop("_key_hash")
    )


def _with_salt(df: DataFrame, spread_by: str | Column) -> DataFrame:
    return df.withColumn(SALT, F.pmod(F.xxhash64(spread_by), F.col(WAYS)).cast("int"))


def join_settings(
    facts: DataFrame, settings: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join ``facts`` to a settings table with one row per key, where any key may be hot.

    If the table has only a few rows, they are inlined as literals to avoid the join.
    """
    rows = settings.take(MAX_INLINED_SETTINGS + 1)
    if not 0 < len(rows) <= MAX_INLINED_SETTINGS:
        return lookup_join(facts, settings, [key], "left", spread_by)

    def inline_setting(name: str, dtype: str) -> Column:
        return F.coalesce(
            *[
                F.when(F.col(key) == row[key], F.lit(row[name]).cast(dtype))
                for row in rows
            ]
        )

    return facts.withColumns(
        {
            name: inline_setting(name, dtype)
            for name, dtype in settings.dtypes
            if name != key
        }
    )


def key_hash(keys: Sequence[str], typed_as: DataFrame) -> Column:
    """Hash ``keys`` cast to their types in ``typed_as``, since both join sides need the same types to hash equally."""
    return F.xxhash64(*[F.col(key).cast(dict(typed_as.dtypes)[key]) for key in keys])


def estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark's size estimate for ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def find_hot_keys(
    facts: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> dict[int, int]:
    """Map each hot key's hash to the number of salt buckets it needs, estimated from a sample.

    ``num_partitions`` is the shuffle partition count and defaults to the session's setting.
    """
    total_buckets = math.ceil(
        (num_partitions or shuffle_partitions(facts.sparkSession))
        / _HOT_PARTITION_SHARE
    )
    sample = facts.select(F.xxhash64(*keys).alias("key_hash")).sample(
        _SAMPLE_FRACTION, seed=0
    )
    counts = sample.groupBy("key_hash").count()
    bucket_count = F.ceil(
        F.col("count") * total_buckets / counts.agg(F.sum("count")).scalar()
    )
    return dict(
        counts.withColumn("ways", bucket_count)
        .where("ways > 1 AND count > 1")
        .drop("count")
        .collect()
    )
