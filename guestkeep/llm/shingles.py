"""Shingle (word n-gram) sets and hash-bucket signatures for finding similar sets."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from guestkeep.llm.batches import (
    to_list_array,
    mix_hashes,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
    words,
)

# Minimum ratio of a set's bucket count to its maximum symmetric difference from a similar set.
_GROUPS_PER_DIFFERENCE = 1.5


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets stored as sorted lists of 64-bit hashes. The top bits of a shingle's hash determine its bucket."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build each text's set of ASCII-lowercased ``width``-word shingles. Fewer words form a single shingle."""
        word_hashes, offsets = words(pc.ascii_lower(texts))
        word_counts = np.diff(offsets)
        remaining_words = np.repeat(offsets[1:], word_counts) - np.arange(
            len(word_hashes)
        )
        ngram_hashes = word_hashes.copy()
        for step in range(1, width):
            np.add(
                ngram_hashes[:-step] * 0x9E3779B97F4A7C15,
                word_hashes[step:],
                out=ngram_hashes[:-step],
                where=remaining_words[:-step] > step,
            )
        sizes = np.maximum(word_counts - width + 1, word_counts > 0)
        shingles = mix_hashes(ngram_hashes[concat_ranges(offsets[:-1], sizes)])
        offsets = sizes_to_offsets(sizes)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        duplicate_indices = np.setdiff1d(
            np.flatnonzero(shingles[1:] == shingles[:-1]) + 1, offsets
        )
        return cls(
            np.delete(shingles, duplicate_indices),
            offsets - np.searchsorted(duplicate_indices, offsets),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, row_indices: np.ndarray) -> ShingleSets:
        sizes = self.sizes[row_indices]
        return ShingleSets(
            self.hashes[concat_ranges(self.offsets[row_indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a 128-bit fingerprint of each set as two int64 arrays."""
        return segment_sums(self.hashes, self.offsets).view(np.int64), segment_sums(
            mix_hashes(self.hashes), self.offsets
        ).view(np.int64)

    def count_vectors(self, bits: int) -> np.ndarray:
        """Return a matrix of shingle counts with one row per set and one column for each of ``2**bits`` buckets."""
        bucket_indices = parent_indices(self.sizes) << bits | (
            self.hashes >> 64 - bits
        ).view(np.int64)
        return np.bincount(bucket_indices, minlength=len(self.sizes) << bits).reshape(
            -1, 1 << bits
        )

    def signatures(
        self, threshold_pct: int
    ) -> Iterator[tuple[int, int, np.ndarray, pa.ListArray]]:
        """Generate per-bucket signatures such that sets with at least ``threshold_pct`` similarity share some.

        Two sets that differ in ``d`` shingles differ in at most ``d`` buckets. If each emits signatures for its
        ``d + 1 + slack`` largest buckets, more than ``slack`` of them match. Both must use the smaller set's bucket
        count, so each set emits signatures for every bucket count that a similar set could require.

        Yields the bucket ``bits``, the ``slack``, and the row indices and signatures of the sets that use them.
        """
        sizes = self.sizes
        min_bits = group_bits(-(-sizes * threshold_pct // 100), threshold_pct)
        max_bits = group_bits(sizes, threshold_pct)
        for bits in range(1, max_bits.max(initial=0) + 1):
            if len(
                row_indices := np.flatnonzero(
                    (sizes > 0) & (min_bits <= bits) & (bits <= max_bits)
                )
            ):
                sets = self.take(row_indices)
                num_buckets = 1 << bits
                counts = sets.count_vectors(bits)
                hash_sums = segment_sums(
                    sets.hashes, sizes_to_offsets(counts.ravel())
                ).reshape(counts.shape)
                digests = mix_hashes(
                    hash_sums + np.arange(num_buckets, 2 * num_buckets, dtype=np.uint64)
                )
                sorted_signatures = np.sort(
                    (255 - counts.clip(max=255)).view(np.uint64) << 56 | digests >> 8
                )
                max_difference = int((num_buckets - 1) / _GROUPS_PER_DIFFERENCE)
                slack = min(num_buckets // 8 + 1, num_buckets - max_difference - 1)
                prefix_lengths = (
                    np.minimum(
                        _max_symmetric_difference(sizes[row_indices], threshold_pct),
                        max_difference,
                    )
                    + 1
                    + slack
                )
                prefix_signatures = sorted_signatures[
                    np.arange(num_buckets) < prefix_lengths[:, None]
                ]
                yield bits, slack, row_indices, to_list_array(
                    prefix_signatures.view(np.int64), sizes_to_offsets(prefix_lengths)
                )


def group_bits(sizes: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Return the number of hash bits for each set size. A set is hashed into ``2**bits`` buckets."""
    return (
        np.ceil(
            np.log2(
                _max_symmetric_difference(sizes, threshold_pct) * _GROUPS_PER_DIFFERENCE
                + 1
            )
        )
        .astype(np.int64)
        .clip(1)
    )


def _max_symmetric_difference(sizes: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Return the maximum size of the symmetric difference between a set and a similar set at least as large."""
    return sizes * (100 - threshold_pct) // threshold_pct
