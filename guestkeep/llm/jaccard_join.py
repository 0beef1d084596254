"""An exact Jaccard self-join on documents' word n-grams, using R-trees over count vectors.

Shingles are hashed into groups, and a document's per-group counts form a point. R-trees over the points bound overlaps
by summed coordinate minima, and only the unpruned pairs are verified (see :mod:`guestkeep.llm.count_tree`).

A corpus-wide tree would not fit on one machine and would prune poorly in so many dimensions, so the join is partitioned:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Similar sets match exactly on some groups, so group signatures serve as blocking keys. Blocking loses no similar
   pair, and a document with no candidate match is not assigned to any block.
3. Each block is split into pages of bounded size, each with its own tree. One task joins the trees of two pages.
4. Each task emits a spanning forest instead of all pairs, and the forests are merged into connected components.
5. In a large block, each page is first joined with only a few others. That is enough to connect a large cluster of
   near duplicates, and only the sets still outside its component are then compared with all the rest.

The cost is therefore linear even if a third of the corpus consists of near duplicates of one text. It is quadratic,
though evenly distributed across executors, in the number of texts that overlap heavily but fall below the threshold,
and in the number of near duplicates when their links are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guestkeep.llm.batches import to_list_array, sizes_to_offsets, iter_text_slices
from guestkeep.llm.columns import (
    DOC_KEY_COLUMNS,
    MAX_ID,
    doc_key_columns,
    valid_utf8_text,
)
from guestkeep.llm.components import connected_components
from guestkeep.llm.count_tree import CountTree, OverlapCounter, is_similar
from guestkeep.llm.selection import drop_duplicate_rows, find_duplicate_keys
from guestkeep.llm.shingles import ShingleSets, group_bits
from guestkeep.operators.joins import lookup_join
from guestkeep.operators.key_filters import prefilter_by_keys, not_named_by
from guestkeep.sources.scratch import materialize, short_lived_tables

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# A page holds about this many sets or this many shingles, whichever is reached first.
PAGE_SETS = 256
PAGE_SHINGLES = 2**19
# Blocks of up to this many pages join all page pairs at once. Larger blocks first join each page with about this many.
FEW_PAGES = 8

_DIGEST = ["digest_high", "digest_low"]


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    id_column: str = "doc_id",
    text_column: str = "text",
    page_sets: int = PAGE_SETS,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` and, if ``count_links`` is set, ``n_links``.

    A text's shingle set is its distinct n-grams of ``shingle_words`` words, split on ASCII whitespace with A-Z
    lowercased. A shorter text is a single shingle, and texts are never truncated. Two rows are linked if their Jaccard
    similarity is at least ``percent`` percent (inclusive). ``component_id`` is the smallest id in the row's connected
    component, and ``n_links`` is the number of other rows it is directly linked to.

    A null or blank text has an empty set and no links. Repeated rows are linked to each other and all returned. Null
    ids sort last, so ``component_id`` is null only if the component has no other id. Other columns are ignored, and
    empty input returns an empty result.
    """
    doc_id, root_id = (
        F.nullif(F.col(name), F.lit(MAX_ID)) for name in ("id", "root.id")
    )
    with short_lived_tables() as materialize_result:
        clustered = _cluster_similar_texts(
            _select_texts(docs, id_column, text_column),
            shingle_words,
            percent,
            page_sets,
            count_links,
        )
        output_columns = [
            doc_id.alias(id_column),
            F.col("size").alias("n_shingles"),
            root_id.alias("component_id"),
        ]
        return materialize_result(
            clustered.select(*output_columns, "n_links")
            if count_links
            else clustered.select(output_columns)
        )


def drop_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    id_column: str = "doc_id",
    text_column: str = "text",
    page_sets: int = PAGE_SETS,
) -> DataFrame:
    """Keep the row with the smallest id in each component of :func:`find_near_duplicates`, with all its columns."""
    with short_lived_tables() as materialize_result:
        clustered = _cluster_similar_texts(
            _select_texts(docs, id_column, text_column),
            shingle_words,
            percent,
            page_sets,
            count_links=False,
        )
        is_root = (F.struct(DOC_KEY_COLUMNS) == F.col("root")).alias("chosen")
        duplicate_keys = materialize_result(
            find_duplicate_keys(
                clustered.where("n_links > 0").select(*DOC_KEY_COLUMNS, is_root)
            )
        )
    return drop_duplicate_rows(docs, duplicate_keys, id_column, text_column)


def _select_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(
        *doc_key_columns(id_column, text_column),
        valid_utf8_text(text_column).alias("text"),
    )


def _cluster_similar_texts(
    texts: DataFrame, width: int, percent: int, page_sets: int, count_links: bool
) -> DataFrame:
    """Return each row's document key, set ``size``, ``root`` (the smallest key in its component) and ``n_links``.
    Without ``count_links``, the count may be partial: only enough links are found to get the components right.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and the similarity must be from 1 to 100 percent"
        )
    signatures = materialize(_compute_signatures(texts, width, percent))
    doc_key = F.struct(DOC_KEY_COLUMNS)

    digest_groups = (
        signatures.where("size > 0")
        .groupBy(_DIGEST)
        .agg(F.min(doc_key).alias("node"), F.count("*").alias("copies"))
    )
    rows = lookup_join(
        signatures.drop("offers"),
        digest_groups.where("copies > 1"),
        _DIGEST,
        "left",
        spread_by="id",
    )
    rows = materialize(
        rows.withColumn("node", F.coalesce("node", doc_key))
        .fillna({"copies": 1})
        .drop(*_DIGEST)
    )

    representatives = not_named_by(
        signatures, rows.where(F.col("node") != doc_key), DOC_KEY_COLUMNS
    )
    assignments = materialize(_assign_blocks(representatives))
    assignments = assignments.join(
        prefilter_by_keys(texts, assignments, ["id"]).dropDuplicates(DOC_KEY_COLUMNS),
        DOC_KEY_COLUMNS,
    )
    members = materialize(
        assignments.join(rows.dropDuplicates(DOC_KEY_COLUMNS), DOC_KEY_COLUMNS)
    ).withColumn("block", F.explode("blocks"))

    size_aggs = _page_count(F.lit(True), page_sets).alias("pages"), F.count("*").alias(
        "sets"
    )
    blocks = materialize(members.groupBy("block").agg(*size_aggs).where("sets > 1"))
    paged = lookup_join(members, blocks, ["block"], "inner", spread_by="id")
    is_large = (F.col("pages") > FEW_PAGES) & F.lit(not count_links)
    links = materialize(
        _join_pages(_initial_page_pairs(paged, is_large), width, percent)
    )
    roots = connected_components(_links_to_edges(links))
    if blocks.where(is_large).count():
        remaining_links = materialize(
            _join_pages(
                _remaining_page_pairs(paged.where(is_large), roots, page_sets),
                width,
                percent,
            )
        )
        if remaining_links.count():
            links = links.union(remaining_links)
            roots = connected_components(_links_to_edges(remaining_links).union(roots))

    nodes = (
        links.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(roots, "node", "left")
    )
    return lookup_join(rows, nodes, ["node"], "left", spread_by="id").withColumns(
        {
            "root": F.coalesce("root", "node"),
            "n_links": F.zeroifnull("n_links") + F.col("copies") - 1,
        }
    )


def _compute_signatures(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Compute the size, digest and group signatures (``offers``) of each text's shingle set."""
    bigint_columns = [*DOC_KEY_COLUMNS, "size", *_DIGEST]
    entry_type = pa.struct(
        {"bits": pa.int64(), "spare": pa.int64(), "signatures": pa.list_(pa.int64())}
    )

    def process_slice(rows: pa.RecordBatch) -> pa.RecordBatch:
        sets = ShingleSets.of_texts(rows["text"], width)
        row_indices = [np.empty(0, np.int64)]
        entries = [pa.array([], entry_type)]
        for bits, spare, set_indices, signatures in sets.signatures(percent):
            field_arrays = [
                np.full(len(set_indices), bits),
                np.full(len(set_indices), spare),
                signatures,
            ]
            row_indices.append(set_indices)
            entries.append(
                pa.StructArray.from_arrays(field_arrays, fields=list(entry_type))
            )
        row_indices = np.concatenate(row_indices)
        offsets = sizes_to_offsets(np.bincount(row_indices, minlength=len(rows)))
        entries_by_row = to_list_array(
            pa.concat_arrays(entries).take(np.argsort(row_indices)), offsets
        )
        return pa.record_batch(
            [rows["id"], rows["variant"], sets.sizes, *sets.digests(), entries_by_row],
            [*bigint_columns, "offers"],
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            process_slice(batch[rows])
            for batch in batches
            for rows in iter_text_slices(batch["text"])
        )

    offers_ddl = (
        "offers array<struct<bits bigint, spare bigint, signatures array<bigint>>>"
    )
    return texts.mapInArrow(
        process_batches,
        ", ".join([*(f"{name} bigint" for name in bigint_columns), offers_ddl]),
    )


def _assign_blocks(sets: DataFrame) -> DataFrame:
    """Assign ``blocks`` to each set that has a candidate match. Similar sets always share at least one block."""
    entries = sets.select(*DOC_KEY_COLUMNS, F.inline("offers"))
    signatures = entries.select(
        *DOC_KEY_COLUMNS, "bits", "spare", F.explode("signatures").alias("signature")
    )
    signature_counts = signatures.groupBy("signature").agg(
        F.count("*").alias("holders"), F.min("id").alias("leader")
    )
    shared_signatures = materialize(signature_counts.where("holders > 1"))
    signatures = materialize(
        prefilter_by_keys(signatures, shared_signatures, ["signature"])
    )
    signatures = lookup_join(
        signatures, shared_signatures, ["signature"], "inner", spread_by="id"
    )

    # Prefix filtering: drop the `spare` most frequent signatures, since those from boilerplate would put unrelated
    # documents in one block. Similar sets share more than `spare` signatures, so both retain their rarest shared one.
    frequency_rank = F.dense_rank().over(
        Window.partitionBy(*DOC_KEY_COLUMNS, "bits").orderBy(
            F.desc("holders"), "signature"
        )
    )
    rare_signatures = signatures.withColumn("commonness", frequency_rank).where(
        "commonness > spare"
    )
    doc_leaders = materialize(
        rare_signatures.groupBy(DOC_KEY_COLUMNS).agg(
            F.collect_set("leader").alias("leaders")
        )
    )

    # A signature's smallest document id (`leader`) is its block id. Overlapping blocks are merged once, so that each
    # document lands in one or two; merging transitively could collapse the whole corpus into a single block.
    doc_leaders = doc_leaders.select(
        *DOC_KEY_COLUMNS,
        F.array_min("leaders").alias("home"),
        F.explode("leaders").alias("leader"),
    )
    merged = lookup_join(
        doc_leaders,
        doc_leaders.groupBy("leader").agg(F.min("home").alias("block")),
        ["leader"],
        "inner",
        "id",
    )
    return merged.groupBy(DOC_KEY_COLUMNS).agg(F.collect_set("block").alias("blocks"))


def _page_count(condition: Column, page_sets: int) -> Column:
    """Return an aggregate for the number of pages needed by a block's sets that match ``condition``."""
    total_weight = F.sum(
        F.when(condition, F.greatest("size", F.lit(PAGE_SHINGLES // page_sets)))
    )
    return F.least(F.ceil(total_weight / PAGE_SHINGLES), F.count_if(condition))


def _pages_below(end: Column) -> Column:
    return F.when(end > 0, F.sequence(F.lit(0), end - 1))


def _initial_page_pairs(members: DataFrame, is_large: Column) -> DataFrame:
    """Assign each set a ``page`` and the ``others`` to join it with: all pages, or its tree neighbours in a large block."""
    page, pages = F.col("page"), F.col("pages")
    children = F.sequence(page * FEW_PAGES, page * FEW_PAGES + FEW_PAGES - 1)
    neighbours = F.array_union(
        F.array(F.floor(page / FEW_PAGES)),
        F.filter(children, lambda child: child < pages),
    )
    paged = members.withColumn("page", F.pmod(F.xxhash64(*DOC_KEY_COLUMNS), pages))
    return paged.withColumn(
        "others", F.when(is_large, neighbours).otherwise(_pages_below(pages))
    )


def _remaining_page_pairs(
    members: DataFrame, roots: DataFrame, page_sets: int
) -> DataFrame:
    """Reassign pages to compare all pairs in a block except those with both sets in its largest component."""
    with_roots = materialize(
        members.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    components = with_roots.groupBy("block", "root").count()
    largest = materialize(
        components.groupBy("block").agg(F.max(F.struct("count", "root")).alias("top"))
    )
    with_largest = lookup_join(with_roots, largest, ["block"], "inner", spread_by="id")
    in_largest = F.col("root") == F.col("top.root")
    outer_pages = F.col("outer")
    inner_pages = F.col("inner")
    page_counts = _page_count(~in_largest, page_sets).alias("outer"), _page_count(
        in_largest, page_sets
    ).alias("inner")
    with_counts = lookup_join(
        with_largest,
        materialize(with_largest.groupBy("block").agg(*page_counts)),
        ["block"],
        "inner",
        spread_by="id",
    )
    key_hash = F.xxhash64(*DOC_KEY_COLUMNS)
    page = F.when(in_largest, outer_pages + F.pmod(key_hash, inner_pages)).otherwise(
        F.pmod(key_hash, outer_pages)
    )
    others = _pages_below(
        F.when(in_largest, outer_pages).otherwise(outer_pages + inner_pages)
    )
    return with_counts.withColumns({"page": page, "others": others})


def _links_to_edges(links: DataFrame) -> DataFrame:
    return links.where("node != lower").select("node", "lower")


def _join_pages(paged: DataFrame, width: int, percent: int) -> DataFrame:
    """Join each page pair, returning every linked ``node`` with its local ``n_links`` and component root (``lower``)."""

    def join_page_pair(page_pair: pa.Table) -> pa.Table:
        page_pair = page_pair.sort_by("node").combine_chunks().to_batches()[0]
        rows, others = _find_similar_pairs(page_pair, width, percent)
        copies = page_pair["copies"].to_numpy()
        n_links = np.bincount(rows, copies[others], len(page_pair)) + np.bincount(
            others, copies[rows], len(page_pair)
        )
        roots = page_pair["node"].take(
            _local_component_roots(rows, others, len(page_pair))
        )
        links = pa.table(
            {
                "node": page_pair["node"],
                "lower": roots,
                "n_links": n_links.astype(np.int64),
            }
        )
        return links.filter(n_links > 0)

    paired = paged.withColumn("other", F.explode("others")).select(
        *("node", "copies", "text", "block", "page"),
        F.least("page", "other").alias("first_page"),
        F.greatest("page", "other").alias("second_page"),
        F.filter("blocks", lambda block: block < F.col("block")).alias(
            "earlier_blocks"
        ),
    )
    node_ddl = "struct<id bigint, variant bigint>"
    page_pairs = paired.groupBy("block", "first_page", "second_page")
    return page_pairs.applyInArrow(
        join_page_pair, f"node {node_ddl}, lower {node_ddl}, n_links bigint"
    )


def _find_similar_pairs(
    page_pair: pa.RecordBatch, width: int, percent: int
) -> np.ndarray:
    """Join the trees of two pages and verify the candidates. A pair is reported only in its first shared block."""
    matches = [np.empty((2, 0), np.int64)]
    page_ids = sorted(
        {page_pair["first_page"][0].as_py(), page_pair["second_page"][0].as_py()}
    )
    pages = [
        np.flatnonzero(page_pair["page"].to_numpy() == page_id) for page_id in page_ids
    ]
    if not all(map(len, pages)):
        return matches[0]
    sets = ShingleSets.of_texts(page_pair["text"], width)
    sizes = sets.sizes
    points = sets.count_vectors(int(group_bits(sizes.mean(), percent)))
    trees = [
        CountTree(points.astype(np.min_scalar_type(points.max())), page)
        for page in pages
    ]
    if candidates := list(trees[0].candidates(trees[-1], percent)):
        shingle_overlap = OverlapCounter(sets.hashes, sizes)
        earlier_blocks = page_pair["earlier_blocks"]
        block_overlap = OverlapCounter(
            earlier_blocks.flatten().to_numpy(),
            pc.list_value_length(earlier_blocks).to_numpy(),
        )
        for rows, others in candidates:
            is_link = is_similar(
                shingle_overlap.between(rows, others),
                sizes[rows],
                sizes[others],
                percent,
            )
            matches.append(
                np.stack([rows, others])[
                    :, is_link & (block_overlap.between(rows, others) == 0)
                ]
            )
    return np.hstack(matches)


def _local_component_roots(
    rows: np.ndarray, others: np.ndarray, size: int
) -> np.ndarray:
    roots = np.arange(size)
    while (is_unmerged := roots[rows] != roots[others]).any():
        rows = roots[rows[is_unmerged]]
        others = roots[others[is_unmerged]]
        np.minimum.at(roots, np.maximum(rows, others), np.minimum(rows, others))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
