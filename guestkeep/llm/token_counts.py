"""Exact token counts for texts and all their prefixes.

Each text's prefix count table is computed in a single pass over the corpus, without a shuffle. Once stored, the table
supports truncation and token budget queries using only SQL functions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestkeep.llm.batches import to_list_array, iter_text_slices
from guestkeep.llm.byte_bpe import ByteBpe
from guestkeep.llm.columns import pack_row, unpack_row, valid_utf8_text


def count_tokens(
    docs_df: DataFrame,
    vocab_path: str,
    budget: int | None = None,
    keep_table: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_tokens`` to ``docs_df``, matching the ``tokenizers`` library's count for the file at ``vocab_path``.

    No special tokens are added, and a special token within a text counts as one. If ``budget`` is set,
    ``fitting_chars`` is the length of the longest prefix within the budget. If ``keep_table`` is set, ``prefix_tokens``
    holds the token counts of the first 1, 2, 3... characters, each tokenised as if the text ended there.

    Every row gets a result, including duplicates. A null or empty text has 0 tokens, 0 fitting characters and an
    empty table. Texts of any length are counted in full, using about 40 bytes of memory per input byte. Other columns
    are preserved unless an output column has the same name. Empty input gives empty output.
    """
    if budget is not None and budget < 0:
        raise ValueError("The budget can't be negative")
    bpe = ByteBpe(vocab_path)
    fields = {"n_tokens": "bigint"}
    if budget is not None:
        fields["fitting_chars"] = "bigint"
    if keep_table:
        fields["prefix_tokens"] = "array<int>"

    def count_slice_tokens(texts: pa.Array) -> pa.Array:
        prefix_counts, offsets = bpe.prefix_counts(texts)
        results = [
            np.where(
                np.diff(offsets) > 0, np.append(prefix_counts, 0)[offsets[1:] - 1], 0
            ).astype(np.int64)
        ]
        if budget is not None:
            ends_within_budget = np.append(
                0, np.flatnonzero(prefix_counts <= budget) + 1
            )
            longest_prefix_ends = ends_within_budget[
                np.searchsorted(ends_within_budget, offsets[1:], side="right") - 1
            ]
            results.append(np.maximum(longest_prefix_ends - offsets[:-1], 0))
        if keep_table:
            results.append(to_list_array(prefix_counts, offsets))
        return pa.StructArray.from_arrays(results, list(fields))

    @F.arrow_udf(", ".join(f"{name} {data_type}" for name, data_type in fields.items()))
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                count_slice_tokens(texts[row_slice])
                for row_slice in iter_text_slices(texts)
            ]
        )

    # Mark the UDF nondeterministic so a downstream filter on the counts doesn't make Spark evaluate it twice.
    counts_df = docs_df.select(
        pack_row(),
        count_tokens_udf.asNondeterministic()(valid_utf8_text(text_column)).alias(
            "counts"
        ),
    )
    return unpack_row(counts_df, **{name: F.col("counts")[name] for name in fields})


def tokens_in_prefix(num_chars: Column, counts_column: str = "prefix_tokens") -> Column:
    """Look up the token count of a text's first ``num_chars`` characters in its stored prefix count table."""
    return F.coalesce(
        F.get(counts_column, F.least(num_chars, F.size(counts_column)).cast("int") - 1),
        F.lit(0),
    )


def truncate_to_budget(
    text: Column, budget: Column, counts_column: str = "prefix_tokens"
) -> Column:
    """Return the longest prefix of ``text`` with at most ``budget`` tokens.

    Appending a character can lower the token count, so this takes the last prefix within the budget instead of
    stopping at the first one that exceeds it.
    """
    lengths_within_budget = F.transform(
        counts_column, lambda count, index: F.when(count <= budget, index + 1)
    )
    return F.left(text, F.coalesce(F.array_max(lengths_within_budget), F.lit(0)))
