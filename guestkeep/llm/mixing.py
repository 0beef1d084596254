"""Mixing sources to target weights by Poisson replication, in SQL functions only.

A source that should make up more or less of the mix than it does of the corpus gets a repetition rate above or below
one. Each document is then repeated a Poisson number of times with that mean. The number comes from a hash of the
document, so it is the same on any cluster and after any retry, and no source is ever gathered in one place.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guestkeep.functions.draws import KeyedRandom
from guestkeep.functions.literals import number_array, string_array
from guestkeep.llm.columns import DOC_KEY_COLUMNS, pack_row, doc_key_columns, unpack_row
from guestkeep.operators.joins import lookup_join
from guestkeep.session import shuffle_partitions
from guestkeep.settings import SEED
from guestkeep.sources.scratch import materialize

Weights = Mapping[str | None, float]

# This far from its mean, a Poisson distribution has less left than a 53-bit draw can tell.
_TAIL_DEVIATIONS = 9
_TAIL_MARGIN = 25


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = SEED,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Copies of the rows of ``docs`` in a random order, each with its ``copy`` number and its ``shuffle_key``.

    In expectation, each source's share of the mix is its share of the ``weights``, and the mix is ``epochs`` times as
    large as the corpus. A source without a weight is left out. Without any ``weights``, a source weighs its size to
    the power of ``1 / temperature``, which favours small sources. ``size`` measures a row: by default its text's
    bytes, ``lit(1)`` to count documents, or a column of token counts. The rows are sorted by ``shuffle_key``.

    Null is a source like any other. A null or negative size counts as 0, but the row is repeated at its source's
    rate; a source of no size at all takes no share and has the rate ``epochs``. Rows with the same id and text, null
    or not, are each repeated equally often. Texts are never cut, other columns pass through unless a result has their
    name, and no rows give no rows.
    """
    if (
        epochs <= 0
        or temperature <= 0
        or not all(0 <= weight < math.inf for weight in (weights or {}).values())
    ):
        raise ValueError(
            "Epochs and temperature must be positive, and weights finite and not negative"
        )
    size = F.octet_length(text_column) if size is None else size
    source = F.coalesce(
        F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit("null")
    ).alias("source")
    sizes = materialize(
        docs.groupBy(source).agg(
            F.sum(F.greatest(size, F.lit(0))).cast("double").alias("size")
        )
    )
    tables = materialize(
        _poisson_tables(_sampling_rates(sizes, weights, temperature, epochs))
    )

    rows = docs.select(pack_row(), source, *doc_key_columns(id_column, text_column))
    rows = rows.withColumn(
        "draw", KeyedRandom(seed, *DOC_KEY_COLUMNS).uniform("copies")
    )
    count = F.col("fewest") + F.size(
        F.filter("cumulative", lambda chance: chance <= F.col("draw"))
    )
    counted = lookup_join(
        rows, tables, ["source"], "inner", spread_by="draw"
    ).withColumn("count", count)
    numbers = F.when(F.col("count") > 0, F.sequence(F.lit(0), F.col("count") - 1))
    copies = counted.select("row", *DOC_KEY_COLUMNS, F.explode(numbers).alias("copy"))

    # The keys are uniform, so equal ranges of them are equal partitions, and sorting needs no sampling pass.
    keyed = copies.select(
        "row",
        "copy",
        KeyedRandom(seed, *DOC_KEY_COLUMNS, "copy").uniform("order").alias("key"),
    )
    parts = shuffle_partitions(docs.sparkSession)
    shuffled = keyed.repartitionById(
        parts, (F.col("key") * parts).cast("int")
    ).sortWithinPartitions("key")
    return unpack_row(shuffled, copy=F.col("copy"), shuffle_key=F.col("key"))


def _sampling_rates(
    sizes: DataFrame, weights: Weights | None, temperature: float, epochs: float
) -> DataFrame:
    """The mean number of copies for each source that is part of the mix."""
    if weights:
        names = string_array("null" if name is None else f"={name}" for name in weights)
        listed = F.map_from_arrays(names, number_array(map(float, weights.values())))
        weighed = sizes.withColumn("weight", F.try_element_at(listed, "source")).where(
            "weight > 0"
        )
    else:
        weighed = sizes.withColumn("weight", F.pow("size", 1 / temperature))
    total_size = sizes.agg(F.sum("size")).scalar()
    total_weight = weighed.where("size > 0").agg(F.sum("weight")).scalar()
    rate = F.when(
        F.col("size") > 0, F.col("weight") / total_weight * total_size / F.col("size")
    ).otherwise(1.0)
    return weighed.select("source", (rate * epochs).alias("rate"))


def _poisson_tables(rates: DataFrame) -> DataFrame:
    """Per source, the ``cumulative`` chances of ``fewest`` copies, of one more, and so on.

    A table's length grows with the square root of the rate. It is built in logarithms, as exp(-rate) would underflow.
    """
    reach = F.sqrt("rate") * _TAIL_DEVIATIONS + _TAIL_MARGIN
    counts = F.sequence(
        F.greatest(F.floor(F.col("rate") - reach), F.lit(0)),
        F.ceil(F.col("rate") + reach),
    )
    whole = Window.partitionBy("source")
    so_far = whole.orderBy("count")
    log_ratio = F.when(
        F.col("count") > 0, F.log(F.col("rate") / F.col("count"))
    ).otherwise(0.0)
    terms = rates.select("source", "rate", F.explode(counts).alias("count"))
    terms = terms.withColumn("term", F.exp(F.sum(log_ratio).over(so_far)))
    chances = terms.withColumn(
        "chance", F.sum("term").over(so_far) / F.sum("term").over(whole)
    )
    cumulative = F.sort_array(F.collect_list("chance")).alias("cumulative")
    return chances.groupBy("source").agg(F.min("count").alias("fewest"), cumulative)
