"""Pack documents into training sequences of several allowed lengths, using best-fit decreasing bin packing.

A document is split only if it exceeds the maximum length. Pieces are randomly assigned to shards of bounded size, and
each shard is packed longest piece first:

1. Place each piece in the open sequence, of any length, with the smallest remaining capacity that fits it.
2. If none has capacity, open a new sequence, choosing the length with the lowest cost per token that fits the piece.
3. Finally, shrink each sequence to the cheapest length that fits its contents.

Only ids and token counts are shuffled. A shard has thousands of pieces, so sharding barely affects packing efficiency.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestkeep.functions.draws import KeyedRandom
from guestkeep.operators.joins import lookup_join
from guestkeep.settings import SEED
from guestkeep.sources.scratch import materialize

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
SHARD_PIECES = 8192


def training_costs(
    lengths: Sequence[int], overhead: float = 128, attention_parity: float = 32768
) -> dict[int, float]:
    """Return the cost of each sequence length in token equivalents: a fixed overhead, a linear term, and a quadratic
    attention term that equals the linear term at a length of ``attention_parity``."""
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def pack_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    shard_pieces: int = SHARD_PIECES,
    seed: int = SEED,
    id_column: str = "doc_id",
    tokens_column: str = "n_tokens",
) -> DataFrame:
    """Build a packing plan with one row per document piece. ``costs`` maps each allowed length to its cost.

    Each row assigns ``n_tokens`` tokens of a document, starting at ``token_start``, to ``sequence_offset`` in sequence
    ``sequence_id`` of length ``sequence_length``. Sequence ids are randomly ordered and not contiguous. The plan
    depends only on the input rows and ``seed``, which also breaks ties.

    Every token is placed exactly once. A long document is split into maximum-length pieces and a remainder. Rows with
    the same id and count are packed separately and numbered by ``copy``, and null is treated as a regular id. A row
    with a null or non-positive count gives one piece of 0 tokens, not assigned to a sequence. Other columns are
    ignored. Empty input gives empty output.
    """
    costs = dict(training_costs(SEQUENCE_LENGTHS) if costs is None else costs)
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError(
            "There must be a permitted length, and lengths and costs must be positive"
        )
    max_length = max(costs)
    total_tokens = F.greatest(F.col(tokens_column).cast("long"), F.lit(0))
    doc_counts = materialize(
        docs.groupBy(F.col(id_column).alias("id"), total_tokens.alias("total")).count()
    )
    copies = doc_counts.select(
        "id", "total", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("copy")
    )
    start_offsets = F.sequence(
        F.lit(0), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(max_length)
    )
    pieces = copies.withColumn("token_start", F.explode(start_offsets))
    pieces = pieces.withColumn(
        "n_tokens", F.least(F.col("total") - F.col("token_start"), F.lit(max_length))
    ).drop("total")
    piece_schema = dict(pieces.dtypes)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard_id, shard = shard["shard"][0].as_py(), shard.sort_by(
            [("n_tokens", "descending"), ("draw", "ascending")]
        )
        sequence_indices, offsets, lengths = best_fit(
            shard["n_tokens"].to_numpy().tolist(), costs
        )
        sequence_ids = np.random.default_rng([abs(seed), shard_id]).permutation(
            len(lengths)
        ) + (shard_id << 32)
        placements = {
            "sequence_id": sequence_ids[sequence_indices],
            "sequence_length": lengths[sequence_indices],
            "sequence_offset": offsets,
        }
        return pa.table({**{name: shard[name] for name in piece_schema}, **placements})

    piece_count = (
        doc_counts.agg(
            F.sum(F.ceil(F.col("total") / max_length) * F.col("count"))
        ).collect()[0][0]
        or 1
    )
    non_empty_pieces = pieces.where("n_tokens > 0").withColumn(
        "draw", KeyedRandom(seed, *piece_schema).bits("packing")
    )
    shards = non_empty_pieces.withColumn(
        "shard", F.pmod("draw", F.lit(math.ceil(piece_count / shard_pieces)))
    ).groupBy("shard")
    schema = {
        **piece_schema,
        **dict.fromkeys(
            ("sequence_id", "sequence_length", "sequence_offset"), "bigint"
        ),
    }
    packed = shards.applyInArrow(
        pack_shard, ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
    )
    return packed.unionByName(
        pieces.where("n_tokens = 0"), allowMissingColumns=True
    ).withColumnRenamed("id", id_column)


def fill_sequences(
    plan: DataFrame,
    docs: DataFrame,
    padding: int,
    id_column: str = "doc_id",
    tokens_column: str = "tokens",
) -> DataFrame:
    """Apply a packing plan, returning each ``sequence_id`` with its padded ``tokens`` and ``piece_starts`` offsets.

    ``docs`` must have one row per id with its token array, regardless of the number of copies in the plan. The query
    raises an error if a piece references missing tokens.
    """
    doc_tokens = docs.select(id_column, F.col(tokens_column).alias("tokens"))
    pieces = lookup_join(
        plan.where("n_tokens > 0"),
        doc_tokens,
        [id_column],
        "left",
        spread_by="sequence_id",
    )
    token_slice = F.slice(
        "tokens", F.col("token_start").cast("int") + 1, F.col("n_tokens").cast("int")
    )
    missing_tokens_error = F.raise_error(
        F.format_string("Document %s lacks tokens that the plan places", id_column)
    )
    validated_slice = (
        F.when(F.size(token_slice) == F.col("n_tokens"), token_slice)
        .otherwise(missing_tokens_error)
        .alias("tokens")
    )
    sorted_pieces = F.sort_array(
        F.collect_list(
            F.struct(F.col("sequence_offset").alias("start"), validated_slice)
        )
    ).alias("pieces")
    tokens = F.flatten("pieces.tokens")
    padded = F.concat(
        tokens,
        F.array_repeat(
            F.lit(padding), (F.col("sequence_length") - F.size(tokens)).cast("int")
        ),
    )
    sequences = pieces.groupBy("sequence_id", "sequence_length").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        padded.alias("tokens"),
        F.col("pieces.start").alias("piece_starts"),
    )


def best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack pieces in input order. Return each piece's sequence index and offset, and each sequence's final length."""
    by_cost_per_token = sorted(
        costs, key=lambda length: (costs[length] / length, -length)
    )
    by_cost = sorted(costs, key=lambda length: (costs[length], length))
    sequence_indices = []
    offsets = []
    loads = []
    open_sequences = []
    for size in sizes:
        if (best_index := bisect_left(open_sequences, (size, 0))) < len(open_sequences):
            remaining_capacity, sequence_index = open_sequences.pop(best_index)
        else:
            remaining_capacity = next(
                length for length in by_cost_per_token if length >= size
            )
            sequence_index = len(loads)
            loads.append(0)
        sequence_indices.append(sequence_index)
        offsets.append(loads[sequence_index])
        loads[sequence_index] += size
        if remaining_capacity > size:
            insort(open_sequences, (remaining_capacity - size, sequence_index))
    lengths = [next(length for length in by_cost if length >= load) for load in loads]
    return (
        np.array(sequence_indices, np.int64),
        np.array(offsets, np.int64),
        np.array(lengths, np.int64),
    )
