"""Compute the byte-level BPE token count of every prefix of a text using dynamic programming.

A prefix's encoding is the encoding of a shorter prefix plus one final token, so ``count[i]`` is
``count[i - len(last_token[i])] + 1``. ``last_token[i]`` starts as byte ``i`` and is merged with its left neighbour for
as long as BPE would merge the two. That neighbour is derived from ``last_token`` of the shorter prefix, so no prefix
needs to be encoded.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from guestkeep.llm.batches import (
    classify_bytes,
    sizes_to_offsets,
    concat_ranges,
    to_utf8_buffers,
)

_LETTER, _NUMBER, _SYMBOL, _SPACE = range(4)
# Contraction suffixes that byte-level pre-tokenisation keeps attached to the apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Below this many unfinished pre-tokens, a scalar loop is faster than vectorised operations.
_FEW_PIECES = 48


class ByteBpe:
    """A BPE vocabulary loaded from a ``tokenizers`` JSON file with byte-level pre-tokenisation and no normaliser.

    Token IDs follow merge order: the 256 single bytes first, then one ID per merge.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_bpe(config)
        token_ids = {symbol: byte for byte, symbol in enumerate(_byte_symbols())}
        pairs = []
        for merge in config["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if (
                left not in token_ids
                or right not in token_ids
                or left + right in token_ids
            ):
                raise ValueError(
                    f"The merge of {left!r} and {right!r} doesn't make a new token from earlier ones"
                )
            pairs.append(token_ids[left] << 32 | token_ids[right])
            token_ids[left + right] = len(token_ids)
        self._pairs = pd.Index(pairs, dtype=np.int64)
        self._right_parts = np.concatenate(
            [np.full(256, -1), self._pairs.to_numpy() & 0xFFFFFFFF]
        )
        self._lengths = np.fromiter(map(len, token_ids), np.int32)
        special_tokens = [token["content"].encode() for token in config["added_tokens"]]
        self._specials = re.compile(
            b"|".join(map(re.escape, special_tokens)) or b"(?!)"
        )

    def prefix_counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of the prefix ending at each character, plus each text's character offset."""
        data, offsets = to_utf8_buffers(texts)
        text_spans = zip(offsets.tolist(), offsets[1:].tolist())
        special_spans = [
            match.span()
            for span in text_spans
            for match in self._specials.finditer(data, *span)
        ]
        special_starts, special_ends = (
            np.array(special_spans, np.int64).reshape(-1, 2).T
        )

        # A partial special token is ordinary text. Once complete, it counts as one token and tokenisation restarts.
        totals = self._running_totals(data, np.concatenate([offsets, special_ends]))
        if special_spans:
            overcount = np.zeros_like(totals)
            overcount[special_ends] = totals[special_ends] - totals[special_starts] - 1
            totals -= np.cumsum(overcount, dtype=np.int32)

        counts = totals[1:] - np.repeat(totals[offsets[:-1]], np.diff(offsets))
        non_final_bytes = np.flatnonzero(data & 0xC0 == 0x80) - 1
        return np.delete(counts, non_final_bytes), offsets - np.searchsorted(
            non_final_bytes, offsets
        )

    def _running_totals(self, data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return the token counts of the first 0, 1, 2... bytes. Each offset in ``boundaries`` ends a text."""
        splits, run_starts, run_ends, long_contractions = _pre_tokenise(
            data, boundaries
        )
        counts = self._counts_within(data, splits)
        totals = np.zeros(len(data) + 1, np.int32)
        totals[1:] = counts + np.repeat(
            sizes_to_offsets(counts[splits[1:] - 1])[:-1].astype(np.int32),
            np.diff(splits),
        )

        # A prefix splits like the full text, except that a trailing "'l" is two pre-tokens and trailing whitespace one.
        totals[long_contractions + 2] = totals[long_contractions] + 2
        run_sizes = run_ends - run_starts
        run_counts = self._counts_within(
            data[concat_ranges(run_starts, run_sizes)], sizes_to_offsets(run_sizes)
        )
        totals[run_ends] = totals[run_starts] + run_counts[np.cumsum(run_sizes) - 1]
        return totals

    def _counts_within(self, data: np.ndarray, splits: np.ndarray) -> np.ndarray:
        """Return the token count of each prefix of each pre-token. Duplicate pre-tokens are computed only once."""
        pieces = pa.Array.from_buffers(
            pa.large_binary(),
            len(splits) - 1,
            [None, pa.py_buffer(splits), pa.py_buffer(data)],
        )
        encoded = pieces.dictionary_encode()
        distinct, offsets = to_utf8_buffers(encoded.dictionary)
        return self._fill_table(distinct, offsets)[
            concat_ranges(offsets[encoded.indices.to_numpy()], np.diff(splits))
        ]

    def _fill_table(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Evaluate the recurrence one byte position at a time, vectorised across pre-tokens."""
        last_token = data.astype(np.int64)
        counts = np.ones(len(data), np.int32)
        starts, ends, depth = offsets[:-1], offsets[1:], 1
        while len(unfinished := np.flatnonzero(starts + depth < ends)) >= _FEW_PIECES:
            starts = starts[unfinished]
            ends = ends[unfinished]
            pos = starts + depth
            while len(pos):
                prev_pos = pos - self._lengths[last_token[pos]]
                counts[pos] = counts[prev_pos] + 1
                merged = self._first_merges(last_token[prev_pos], last_token[pos])
                pos, merged = pos[merged > 0], merged[merged > 0]
                last_token[pos], counts[pos] = merged, 1
                pos = pos[self._lengths[merged] <= depth]
            depth += 1

        merge_cache = {}
        for start, end in zip(starts[unfinished].tolist(), ends[unfinished].tolist()):
            for pos in range(start + depth, end):
                token, prev_pos = last_token.item(pos), pos - 1
                while prev_pos >= start:
                    if (pair := (last_token.item(prev_pos), token)) not in merge_cache:
                        merge_cache[pair] = self._first_merge(*pair)
                    if not merge_cache[pair]:
                        break
                    token = merge_cache[pair]
                    prev_pos = pos - self._lengths.item(merge_cache[pair])
                last_token[pos], counts[pos] = token, (
                    counts.item(prev_pos) + 1 if prev_pos >= start else 1
                )
        return counts

    def _first_merge(self, left: int, token: int) -> int:
        """Return the ID that ``token`` merges into after a prefix whose own encoding ends in ``left``, or 0 if none.

        Before the merge that created ``left``, the prefix ended in the right child of ``left``, and before that in
        that token's right child. The result is the earliest merge of ``token`` with one of these suffix tokens that
        applies before another merge consumes the suffix token.
        """
        result, consumed_at = 0, len(self._lengths)
        while left >= 0 and consumed_at > token:
            if (pair := left << 32 | token) in self._pairs and (
                merged := self._pairs.get_loc(pair) + 256
            ) < consumed_at:
                result = merged
            left, consumed_at = self._right_parts.item(left), left
        return result

    def _first_merges(self, left_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Vectorised version of :meth:`_first_merge`."""
        result = np.zeros(len(tokens), np.int64)
        rows = np.arange(len(tokens))
        consumed_at = len(self._lengths)
        while len(rows):
            merged = self._pairs.get_indexer(left_tokens << 32 | tokens) + 256
            valid = np.flatnonzero((merged >= 256) & (merged < consumed_at))
            result[rows[valid]] = merged[valid]
            active = np.flatnonzero(left_tokens > np.maximum(tokens, 255))
            rows = rows[active]
            tokens = tokens[active]
            consumed_at = left_tokens[active]
            left_tokens = self._right_parts[consumed_at]
        return result


def _pre_tokenise(data: np.ndarray, boundaries: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the pre-token offsets (which merges cannot cross), the starts and ends of whitespace runs that are
    split across two pre-tokens, and the starts of three-byte contractions."""
    classes = classify_bytes(data, _classify_char)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[boundaries] = True
    is_split = is_boundary.copy()
    is_split[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word, and attach it to the word if it is a plain space.
    is_space = classes == _SPACE
    run_starts = np.flatnonzero(is_space & is_split[:-1])
    run_ends = np.flatnonzero(is_space & is_split[1:]) + 1
    run_starts = run_starts[~is_boundary[run_ends]]
    run_ends = run_ends[~is_boundary[run_ends]]
    last_char_starts = run_ends - 1
    while (is_continuation := data[last_char_starts] & 0xC0 == 0x80).any():
        last_char_starts -= is_continuation
    is_split[last_char_starts] = True
    is_split[run_ends] = data[last_char_starts] != ord(" ")

    apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
    long_contractions = []
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, start=1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_split[matches + 1], is_split[matches + 1 + len(suffix)] = False, True
        if len(suffix) == 2:
            long_contractions.append(matches)
    is_split_run = last_char_starts > run_starts
    return (
        np.flatnonzero(is_split),
        run_starts[is_split_run],
        run_ends[is_split_run],
        np.concatenate(long_contractions),
    )


def _classify_char(character: str) -> int:
    """Classify a character by whether the pre-tokeniser groups it with a letter, a digit or a symbol.

    Probes ``tokenizers`` directly because the library has its own Unicode tables.
    """
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    probes = {"a": _LETTER, "0": _NUMBER, "!": _SYMBOL}
    return next(
        (
            char_class
            for probe, char_class in probes.items()
            if len(split(probe + character)) == 1
        ),
        _SPACE,
    )


def _byte_symbols() -> list[str]:
    """Return each byte's vocabulary symbol: visible Latin-1 maps to itself, the rest to code points from 256 up."""
    extra_codes = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != ord(" ") else next(extra_codes))
        for byte in range(256)
    ]


def _require_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added = config["added_tokens"]
    unsupported_features = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added
            for option in ("single_word", "lstrip", "rstrip")
        ),
        *(
            token is not other and token["content"] in other["content"]
            for token in added
            for other in added
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_features)
    ):
        raise ValueError("Only plain byte-level BPE vocabularies are supported")
