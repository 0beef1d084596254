"""Array helpers for processing Arrow batches of text inside Spark tasks.

Lists are stored as flattened values plus ``offsets``: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays use tens of bytes per byte of text, so batches are processed in slices of about this size.
SLICE_BYTES = 2**21


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the list that each flattened value belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list modulo 2**64."""
    return np.diff(np.cumulative_sum(hashes, include_initial=True)[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    hashes = (hashes ^ (hashes >> 30)) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ (hashes >> 27)) * 0x94D049BB133111EB
    return hashes ^ (hashes >> 31)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return row slices containing about :data:`SLICE_BYTES` of text each. Individual texts are never split."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(
        texts.buffers()[1] or bytes(8), np.int64, len(texts) + 1, 8 * texts.offset
    )
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def classify_bytes(data: np.ndarray, classify_char: Callable[[str], int]) -> np.ndarray:
    """Label each UTF-8 byte with its character's class. ``classify_char`` is called once per distinct character."""
    ascii_table = bytes(classify_char(chr(code)) for code in range(128)).ljust(
        256, b"\0"
    )
    classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    non_ascii = np.flatnonzero(data >= 128)
    codes = pa.array(
        np.frombuffer(data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32)
    ).dictionary_encode()
    code_classes = np.array(
        [classify_char(chr(code)) for code in codes.dictionary.to_numpy()], np.uint8
    )
    classes[non_ascii] = code_classes[codes.indices.to_numpy()][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return classes


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return a 64-bit hash per word, plus the offsets of each text's words."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    unique_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    # Leading or trailing whitespace produces an empty string in the split output.
    empty_idx = np.flatnonzero(pc.binary_length(word_lists.flatten()).to_numpy() == 0)
    offsets = sizes_to_offsets(pc.list_value_length(word_lists).to_numpy())
    return hashes[
        np.delete(encoded.indices.to_numpy(), empty_idx)
    ], offsets - np.searchsorted(empty_idx, offsets)
