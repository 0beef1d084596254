"""Bloom filter cascade: exact set membership for every key in a known universe, using a few bits per member.

The first filter stores the members. The second stores the first filter's false positives from the universe, the third
stores the members that are false positives of the second, and so on until a level has no false positives. A key is a
member if the first level to reject it stores non-members, or if no level rejects it and the last one stores members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestkeep.llm.batches import mix_hashes
from guestkeep.sources.scratch import materialize

# Enough for tens of millions of members. Cascade size grows only logarithmically with the size of the universe.
MAX_CASCADE_BYTES = 2**27


def fingerprints(keys: pa.Array) -> np.ndarray:
    """Return two 64-bit hashes per key."""
    encoded = keys.cast(pa.large_binary()).dictionary_encode()
    digests = b"".join(
        map(xxhash.xxh3_128_digest, encoded.dictionary.to_numpy(zero_copy_only=False))
    )
    return np.frombuffer(digests, np.uint64).reshape(-1, 2)[encoded.indices.to_numpy()]


@dataclass(frozen=True)
class BloomLayout:
    """Maps keys to bit positions in the Bloom filter of one cascade level."""

    depth: int
    words: int
    probes: int

    @classmethod
    def sized(cls, depth: int, num_keys: int, error_rate: float) -> BloomLayout:
        probes = max(round(-math.log2(error_rate)), 1)
        return cls(depth, math.ceil(num_keys * probes / math.log(2) / 64), probes)

    def place(self, hashes: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's word index and single-bit mask for the given probe."""
        bits = mix_hashes(
            hashes[:, 0] + mix_hashes(hashes[:, 1] + (self.depth << 8 | probe))
        ) % (64 * self.words)
        return (bits >> 6).view(np.int64), 1 << (bits & 63)

    def accepted(self, words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the keys whose bits are all set."""
        rows = np.arange(len(hashes))
        for probe in range(self.probes):
            word_indices, masks = self.place(hashes[rows], probe)
            rows = rows[words[word_indices] & masks != 0]
        return rows


@dataclass(frozen=True)
class BloomCascade:
    levels: list[tuple[BloomLayout, np.ndarray]]

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Test membership. Exact for the members and universe used to build the cascade; approximate otherwise."""
        is_member = np.zeros(len(hashes), bool)
        rows = np.arange(len(hashes))
        for layout, words in self.levels:
            rows = rows[layout.accepted(words, hashes[rows])]
            is_member[rows] = layout.depth % 2 == 0
        return is_member


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> BloomCascade:
    """Build a cascade from two DataFrames with a string ``key`` column. They may overlap and contain duplicates.

    The universe is scanned twice and never shuffled; only the distinct keys that pass the first level are. Raises
    ``ValueError`` if the cascade would exceed ``max_bytes``, making it too large to send to every executor.
    """
    included = materialize(members.select("key").distinct())
    excluded = universe.select("key")
    levels = []
    num_included = included.count()
    num_excluded = excluded.agg(F.approx_count_distinct("key")).collect()[0][0]
    while num_included:
        # Size is minimal when a level has about as many false positives as stored keys. A much lower rate costs a few
        # more bits but eliminates most levels, each of which takes a pass to build.
        layout = BloomLayout.sized(
            len(levels),
            num_included,
            num_included / max(num_excluded, num_included) / 8,
        )
        if 8 * (layout.words + sum(len(words) for _, words in levels)) > max_bytes:
            raise ValueError(
                f"The cascade would be larger than {max_bytes} bytes; split the list or raise the limit"
            )
        levels.append((layout, _build_bloom_filter(layout, included)))
        matches = _apply_bloom_filter(*levels[-1], excluded)
        if layout.depth == 0:
            tagged = matches.withColumn("is_listed", F.lit(False)).union(
                included.withColumn("is_listed", F.lit(True))
            )
            matches = (
                tagged.groupBy("key")
                .agg(F.max("is_listed").alias("is_listed"))
                .where("NOT is_listed")
            )
        included, excluded = materialize(matches.select("key")), included
        num_included, num_excluded = included.count(), num_included
    return BloomCascade(levels)


def _build_bloom_filter(layout: BloomLayout, keys: DataFrame) -> np.ndarray:
    """Build a Bloom filter over ``keys`` as 64-bit words, combining the bits set by each task with a bitwise OR."""

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes in (fingerprints(batch["key"]) for batch in batches):
            for word_indices, masks in (
                layout.place(hashes, probe) for probe in range(layout.probes)
            ):
                yield pa.record_batch(
                    [word_indices, masks.view(np.int64)], ["number", "mask"]
                )

    bits = keys.mapInArrow(set_bits, "number bigint, mask bigint")
    nonzero_words = bits.groupBy("number").agg(F.bit_or("mask").alias("word")).toArrow()
    words = np.zeros(layout.words, np.int64)
    words[nonzero_words["number"].to_numpy()] = nonzero_words["word"].to_numpy()
    return words.view(np.uint64)


def _apply_bloom_filter(
    layout: BloomLayout, words: np.ndarray, keys: DataFrame
) -> DataFrame:
    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unique_keys in (pc.unique(batch["key"]) for batch in batches):
            yield pa.record_batch(
                [unique_keys.take(layout.accepted(words, fingerprints(unique_keys)))],
                ["key"],
            )

    return keys.mapInArrow(filter_batches, "key string")
