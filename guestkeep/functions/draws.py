"""Deterministic random value generation.

``rand(seed)`` depends on partitioning, so its output changes with the cluster size and can change when a failed
task is retried. These expressions hash the seed, a salt and the row key instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


class KeyedRandom:
    """Generates deterministic random values per row ``key``. Different salts give independent values."""

    def __init__(self, seed: int, *key: str | Column):
        self._seed = F.lit(seed).cast("long")
        self._key = key

    def bits(self, salt: str) -> Column:
        return F.xxhash64(self._seed, F.lit(salt), *self._key)

    def uniform(self, salt: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample uniformly from ``[low, high)``."""
        mantissa = F.shiftrightunsigned(self.bits(salt), 64 - _MANTISSA_BITS)
        return mantissa * ((high - low) / 2**_MANTISSA_BITS) + low

    def index(self, salt: str, size: int) -> Column:
        """Sample a bigint from 0 to ``size - 1``."""
        return F.pmod(self.bits(salt), F.lit(size))

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Sample an int from ``low`` to ``high``, inclusive."""
        return (self.index(salt, high - low + 1) + low).cast("int")

    def choice(self, salt: str, values: Sequence) -> Column:
        return F.lit(list(values))[self.integer(salt, 0, len(values) - 1)]

    def day(self, salt: str, start_date: date, end_date: date) -> Column:
        return F.date_add(
            F.lit(start_date), self.integer(salt, 0, (end_date - start_date).days)
        )

    def normal(self, salt: str) -> Column:
        """Sample from the standard normal distribution using the Box-Muller transform."""
        radius = F.sqrt(-2 * F.log1p(-self.uniform(f"{salt} radius")))
        return radius * F.cos(self.uniform(f"{salt} angle", high=2 * math.pi))

    def uuid(self, salt: str) -> Column:
        return name_uuid(self._seed, F.lit(salt), *self._key)


def name_uuid(*parts: str | Column) -> Column:
    """Return a deterministic version 3 UUID derived from ``parts``."""
    digest = F.md5(F.concat_ws("/", *parts))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
