"""Dropping lines that follow a template which recurs across documents, in SQL functions only.

Lines are parsed as log messages are, by a tree of fixed depth:

1. Tokens that are obviously variable (numbers, addresses) are masked.
2. The number of tokens and the leading tokens lead to a leaf.
3. Within a leaf, a token is constant if a good share of the lines have it in that place. A line that is mostly
   constants has the rest generalised to wildcards; any other line is its own template.
4. That settles the templates which dominate their leaf. Every other line is judged against the lines like it only.
   What no template takes is counted again, and a leaf that yields nothing is split by a further frequent token, until
   nothing changes.

Counting takes the place of the usual line-by-line clustering, so the result doesn't depend on the order of the lines.
A leaf with too few lines can't hold a recurring template, and one with only copies of a line has nothing to generalise,
so their lines are never split into tokens or shuffled. The others, which in a large corpus hold most of its prose, are
shuffled once to have their tokens counted. After that a line is only a hash, unless different lines of its leaf share
enough tokens to generalise it.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestkeep.llm.columns import (
    DOC_KEY_COLUMNS,
    pack_row,
    doc_key_columns,
    let,
    collapse_whitespace,
    unpack_row,
)
from guestkeep.operators.joins import SALT, WAYS, lookup_join, salt_hot_keys
from guestkeep.operators.key_filters import prefilter_by_keys
from guestkeep.session import release_memory
from guestkeep.sources.scratch import materialize, short_lived_tables

WILDCARD = "<*>"
# A whole token with a digit, an at sign or a URL scheme in it.
_VARIABLE_TOKEN_PATTERN = r"(?<![^ ])(?=[^ ]*?(?:[0-9@]|://))[^ ]++"
# Every variable token has one of these characters, which are far quicker to look for.
_VARIABLE_HINT_PATTERN = "[0-9@:]"
# The white space that a line can hold besides plain spaces.
_CONTROL_WHITESPACE = "\t\v\f\r"
_TOKEN_POSITION_KEY = ["leaf", "place", "token"]


@dataclass(frozen=True)
class TemplateRules:
    """What makes a template, and when it recurs."""

    # A template recurs if this many documents have it, or more.
    min_documents: int = 10
    # The levels of the tree below the token count.
    leading_tokens: int = 2
    # A constant is in its place in at least this share of a cluster of similar lines, and in `min_documents` of them.
    constant_share: float = 0.2
    # A line is generalised if this share of its tokens are constants, and more than just the leading ones.
    min_similarity: float = 0.5
    # Lines of more tokens than this aren't alike by chance, so `min_documents` is at most `long_documents` for them.
    long_tokens: int = 50
    long_documents: int = 2


DEFAULT_RULES = TemplateRules()


def drop_template_lines(
    docs: DataFrame,
    rules: TemplateRules = DEFAULT_RULES,
    keep_first: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``docs`` without the lines of recurring templates in their texts, and with the number of ``dropped_lines``.

    With ``keep_first``, the document with the smallest id keeps its lines of each template, so that a much copied text
    loses its copies but stays in the corpus. Lines end at line feeds, and those that stay are unchanged.

    Every row is returned, even if nothing is left of its text. Null texts stay null, blank lines stay, and lines and
    texts of any length are parsed whole. Rows with the same id and text are one document and fare alike; a null id
    comes after all others. Other columns pass through unless a result has their name, and no rows give no rows.
    """
    with short_lived_tables() as keep:
        _, uses, recurring = _mine_templates(docs, rules, id_column, text_column)
        doomed = lookup_join(
            uses, recurring, ["template_id"], "inner", spread_by=_line_key()
        )
        if keep_first:
            doomed = doomed.where(F.struct(DOC_KEY_COLUMNS) != F.col("first"))
        doomed = keep(
            doomed.groupBy(DOC_KEY_COLUMNS).agg(
                F.collect_set("line_no").alias("doomed")
            )
        )

    def without_doomed(lines: Column) -> Column:
        staying = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "doomed")
        return F.array_join(F.transform(staying, lambda number: lines[number]), "\n")

    rows = docs.select(pack_row(), *doc_key_columns(id_column, text_column)).join(
        doomed, DOC_KEY_COLUMNS, "left"
    )
    text = F.col("row")[text_column]
    rest = F.when(F.col("doomed").isNull(), text).otherwise(
        let(F.split(text, "\n"), without_doomed)
    )
    return unpack_row(
        rows, **{text_column: rest}, dropped_lines=F.zeroifnull(F.array_size("doomed"))
    )


def find_recurring_templates(
    docs: DataFrame,
    rules: TemplateRules = DEFAULT_RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Each ``template`` that :func:`drop_template_lines` acts on, with the number of ``documents`` that have it."""
    with short_lived_tables() as keep:
        templates, _, recurring = _mine_templates(docs, rules, id_column, text_column)
        recurring = materialize(recurring)
        templates = prefilter_by_keys(templates, recurring, ["template_id"]).distinct()
        return keep(
            templates.join(recurring, "template_id").select("template", "documents")
        )


def _mine_templates(
    docs: DataFrame, rules: TemplateRules, id_column: str, text_column: str
) -> tuple[DataFrame, ...]:
    """The texts of templates, the lines that use a template which may recur, and the templates that do."""
    if (
        min(rules.min_documents, rules.long_documents) < 2
        or rules.leading_tokens < 1
        or rules.constant_share <= 0
    ):
        raise ValueError(
            "Templates need two documents, a leading token and a positive share for constants"
        )
    texts = docs.select(
        *doc_key_columns(id_column, text_column), F.col(text_column).alias("text")
    )
    lines = texts.select(
        *DOC_KEY_COLUMNS, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.where(
        F.ltrim("line", F.lit(f" {_CONTROL_WHITESPACE}")) != ""
    ).withColumn("line", _normalise_whitespace(F.col("line")))
    lines = lines.withColumns(
        {"leaf": _leaf_key(rules), "needed": _min_document_count(_token_count(), rules)}
    )
    is_varied = (F.min(F.xxhash64("line")) < F.max(F.xxhash64("line"))).alias(
        "is_varied"
    )
    leaves = lines.groupBy("leaf", "needed").agg(
        F.count("*").alias("leaf_lines"), is_varied
    )
    busy = materialize(leaves.where("leaf_lines >= needed").drop("needed"))
    lines = prefilter_by_keys(lines, busy, ["leaf"]).withColumn(
        "line", _mask_variables(F.col("line"))
    )
    # Wildcards alone say nothing about a line, so it has no wording by which it could recur.
    lines = materialize(
        lines.withColumn(
            "wording", F.when(_has_words(F.col("line")), F.xxhash64("line"))
        )
    )
    worded = lines.where("wording IS NOT NULL")
    frequent = materialize(
        _frequent_tokens(
            prefilter_by_keys(lines, busy.where("is_varied"), ["leaf"]), rules
        )
    )
    crowded = materialize(_candidate_leaves(frequent, rules))
    constants = materialize(
        _find_constant_tokens(
            prefilter_by_keys(frequent, crowded, ["leaf"]), busy, rules
        )
    )
    generalised = _generalise(worded, constants, rules)

    wordings = materialize(_candidate_templates(worded, generalised))
    uses = prefilter_by_keys(
        worded.select(*DOC_KEY_COLUMNS, "line_no", "wording", "needed"),
        wordings,
        ["wording"],
    )
    uses = materialize(
        lookup_join(uses, wordings, ["wording"], "inner", spread_by=_line_key())
    )
    templates = generalised.select("template_id", "template").union(
        worded.select("wording", "line")
    )
    recurring = materialize(_aggregate_recurring_templates(uses))

    settled = lookup_join(
        wordings.where("template_id != wording"),
        recurring,
        ["template_id"],
        "left_semi",
        "wording",
    )
    unsettled = materialize(
        _unresolved_lines(worded, crowded, settled, frequent, rules)
    )
    release_memory(docs.sparkSession)
    if passes := list(_cluster_lines(unsettled, frequent, rules)):
        taken = reduce(lambda some, more: some.unionByName(more), passes)
        others = lookup_join(
            uses,
            taken.select("wording").distinct(),
            ["wording"],
            "left_anti",
            _line_key(),
        )
        uses = materialize(others.unionByName(taken.select(uses.columns)))
        templates = templates.union(taken.select(templates.columns))
        recurring = _aggregate_recurring_templates(uses)
    return templates, uses, recurring


def _aggregate_recurring_templates(uses: DataFrame) -> DataFrame:
    """Each ``template_id`` that enough ``documents`` use, with the ``first`` of them."""
    users = (
        uses.select("template_id", "needed", *DOC_KEY_COLUMNS)
        .distinct()
        .groupBy("template_id", "needed")
    )
    counted = users.agg(
        F.count("*").alias("documents"), F.min(F.struct(DOC_KEY_COLUMNS)).alias("first")
    )
    return counted.where("documents >= needed").drop("needed")


def _line_key() -> Column:
    return F.xxhash64(*DOC_KEY_COLUMNS, "line_no")


def _normalise_whitespace(line: Column) -> Column:
    """``line`` with single spaces between its tokens and none around them. Bytes are searched faster than text."""
    signs = [
        F.contains(line.cast("binary"), F.lit(sign.encode()))
        for sign in ("  ", *_CONTROL_WHITESPACE)
    ]
    return F.trim(
        F.when(reduce(operator.or_, signs), collapse_whitespace(line)).otherwise(line)
    )


def _mask_variables(tokens: Column) -> Column:
    return F.when(
        tokens.rlike(_VARIABLE_HINT_PATTERN),
        F.regexp_replace(tokens, _VARIABLE_TOKEN_PATTERN, WILDCARD),
    ).otherwise(tokens)


def _token_count() -> Column:
    return F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "))) + 1


def _min_document_count(size: Column, rules: TemplateRules) -> Column:
    """The number of documents in which a template of ``size`` tokens recurs."""
    for_long_lines = min(rules.long_documents, rules.min_documents)
    return F.when(size > rules.long_tokens, for_long_lines).otherwise(
        rules.min_documents
    )


def _leaf_key(rules: TemplateRules) -> Column:
    return F.xxhash64(
        _token_count(),
        _mask_variables(F.substring_index("line", " ", rules.leading_tokens)),
    )


def _frequent_tokens(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Each ``token`` that enough ``lines`` of a leaf have in one ``place``, with the ``size`` of these lines.

    ``wordings`` is the number of different lines among them, or more in a leaf that is spread over several tasks.
    """
    salted = salt_hot_keys(lines, ["leaf"], _line_key()).withColumn(
        "share", F.xxhash64("leaf", SALT)
    )
    total = F.sum("lines").alias("lines")
    keys = ["leaf", "size", "place", "token"]

    def counted(shares: DataFrame) -> DataFrame:
        gathered = (
            shares.select("share", "leaf", "line")
            .repartition("share")
            .groupBy("share", "leaf", "line")
        )
        wordings = gathered.agg(
            F.count("*").alias("lines"), _token_count().alias("size")
        )
        placed = wordings.select(
            "*", F.posexplode(F.split("line", " ")).alias("place", "token")
        )
        return (
            placed.groupBy("share", *keys)
            .agg(total, F.count("*").alias("wordings"))
            .drop("share")
        )

    # A leaf that is all in one task has its final counts there, so its tokens are never shuffled.
    spread = (
        counted(salted.where(F.col(WAYS) > 1))
        .groupBy(keys)
        .agg(total, F.sum("wordings").alias("wordings"))
    )
    return (
        counted(salted.where(F.col(WAYS) == 1))
        .union(spread)
        .where(F.col("lines") >= _min_document_count(F.col("size"), rules))
    )


def _find_constant_tokens(
    frequent: DataFrame, busy: DataFrame, rules: TemplateRules
) -> DataFrame:
    """The ``constants`` of each place, or null, for the leaves that have enough of them and some other tokens too."""
    frequent = lookup_join(
        frequent, busy, ["leaf"], "inner", spread_by=F.xxhash64("place", "token")
    )
    constant = frequent.where(
        F.col("lines") >= F.col("leaf_lines") * rules.constant_share
    )
    # A place has at most 1 / constant_share constants, so a leaf's list is no longer than a few of its lines.
    in_order = F.sort_array(F.collect_list(F.struct("place", "token"))).alias("entries")
    has_others = (F.sum("lines") < F.max("leaf_lines") * F.col("size")).alias(
        "has_others"
    )
    leaves = (
        constant.groupBy("leaf", "size").agg(in_order, has_others).where("has_others")
    )
    leaves = leaves.where(
        _is_similar(F.size(F.array_distinct("entries.place")), F.col("size"), rules)
    )

    def after_gap(entry: Column, number: Column) -> Column:
        gap = entry["place"] - F.coalesce(
            F.get("entries", number - 1)["place"], F.lit(-1)
        )
        mark = F.when(gap == 0, " ").otherwise(F.repeat(F.lit("\n"), gap - 1))
        return F.when(gap == 1, entry["token"]).otherwise(
            F.concat(mark, entry["token"])
        )

    def listed(tokens: Column) -> Column:
        return F.when(tokens.contains(" "), F.split(tokens, " ")).when(
            tokens != "", F.array(tokens)
        )

    # Tokens hold no white space, so line feeds can part the places, and spaces the tokens of one place.
    places = F.replace(
        F.array_join(F.transform("entries", after_gap), "\n"), F.lit("\n "), F.lit(" ")
    )
    return leaves.select(
        "leaf", F.transform(F.split(places, "\n"), listed).alias("constants")
    )


def _generalise(
    lines: DataFrame, constants: DataFrame, rules: TemplateRules
) -> DataFrame:
    """The ``wording`` and ``template`` of each line whose leaf has ``constants``."""
    lines = lookup_join(
        prefilter_by_keys(lines, constants, ["leaf"]),
        constants,
        ["leaf"],
        "inner",
        _line_key(),
    )
    tokens = F.split("line", " ")
    kept = F.zip_with(
        tokens,
        "constants",
        lambda token, allowed: F.when(F.array_contains(allowed, token), token),
    )
    is_similar = _is_similar(F.size(F.array_compact("kept")), F.size("kept"), rules)
    general = F.array_join("kept", " ", WILDCARD)
    template = (
        F.when(is_similar & _has_words(general), general)
        .otherwise(F.col("line"))
        .alias("template")
    )
    return (
        lines.withColumn("kept", kept)
        .select("wording", template)
        .withColumn("template_id", F.xxhash64("template"))
    )


def _candidate_templates(lines: DataFrame, generalised: DataFrame) -> DataFrame:
    """The ``template_id`` of each ``wording`` that shares a leaf with generalised lines or is frequent by itself."""
    both = lines.select("wording", "needed").unionByName(
        generalised.drop("template"), allowMissingColumns=True
    )
    is_frequent = (F.count("*") >= F.max("needed")).alias("is_frequent")
    wordings = both.groupBy("wording").agg(
        F.max("template_id").alias("template_id"), is_frequent
    )
    possible = wordings.where("template_id IS NOT NULL OR is_frequent")
    return possible.select(
        "wording", F.coalesce("template_id", "wording").alias("template_id")
    )


def _candidate_leaves(frequent: DataFrame, rules: TemplateRules) -> DataFrame:
    """Each ``leaf`` whose wordings share enough ``frequent`` tokens for a template. Elsewhere a line is its own.

    The leaf ``is_dense`` if these make up half of all its tokens.
    """
    is_crowded = _is_similar(
        F.count_if(F.col("wordings") > 1), F.col("size"), rules
    ).alias("is_crowded")
    is_dense = (2 * F.sum("lines") >= F.max("lines") * F.col("size")).alias("is_dense")
    return (
        frequent.groupBy("leaf", "size")
        .agg(is_crowded, is_dense)
        .where("is_crowded")
        .select("leaf", "is_dense")
    )


def _unresolved_lines(
    lines: DataFrame,
    crowded: DataFrame,
    settled: DataFrame,
    frequent: DataFrame,
    rules: TemplateRules,
) -> DataFrame:
    """At least the lines of ``crowded`` leaves with enough ``frequent`` tokens, without the ``settled`` wordings."""
    # Tokens are sieved in the scan, so that those of prose aren't shuffled. In a dense leaf most would pass.
    sparse = materialize(crowded.where("NOT is_dense"))
    placed = _explode_tokens(prefilter_by_keys(lines, sparse, ["leaf"]))
    sought = prefilter_by_keys(frequent, sparse, ["leaf"])
    hits = prefilter_by_keys(placed, sought, _TOKEN_POSITION_KEY)
    # A leaf's first token is always frequent, so its hits count the copies of a wording.
    per_copy = F.try_divide(F.count("*"), F.count_if(F.col("place") == 0))
    hits = hits.groupBy("wording", "size").agg(per_copy.alias("hits"))
    likely = hits.where(_is_similar(F.col("hits"), F.col("size"), rules)).select(
        "wording"
    )
    likely = likely.union(
        prefilter_by_keys(lines, crowded.where("is_dense"), ["leaf"]).select("wording")
    ).distinct()
    likely = materialize(likely.join(settled, "wording", "left_anti"))
    return lookup_join(
        prefilter_by_keys(lines, likely, ["wording"]),
        likely,
        ["wording"],
        "left_semi",
        _line_key(),
    )


def _explode_tokens(lines: DataFrame) -> DataFrame:
    sized = lines.withColumn("size", _token_count())
    return sized.select(
        "leaf",
        "wording",
        "size",
        F.posexplode(F.split("line", " ")).alias("place", "token"),
    )


def _cluster_lines(
    lines: DataFrame, frequent: DataFrame, rules: TemplateRules
) -> Iterator[DataFrame]:
    """Pass by pass, the lines that a recurring ``template`` takes. Every leaf shrinks or splits, so the passes end."""
    is_recounted = False
    while not (frequent.isEmpty() or lines.isEmpty()):
        # What the first pass leaves may differ in fields of few values, so from then on only common tokens are kept.
        judged = materialize(
            _judge(
                lines, frequent, 1.0 if is_recounted else rules.constant_share, rules
            )
        )
        lines = materialize(
            lookup_join(lines, judged, ["wording"], "inner", _line_key())
        )
        recurring = materialize(_aggregate_recurring_templates(lines).drop("first"))
        lines = materialize(
            lookup_join(lines, recurring, ["template_id"], "left", _line_key())
        )
        yield lines.where("documents IS NOT NULL")
        # The first counts include the settled lines, so a leaf that yielded nothing by them may yet do so unsplit.
        lines = (_split_unmatched_leaves(lines) if is_recounted else lines).where(
            "documents IS NULL"
        )
        lines = materialize(
            lines.drop("template", "template_id", "branch", "documents")
        )
        # A pass runs a dozen queries, and the texts decide how many passes there are.
        release_memory(lines.sparkSession)
        if lines.isEmpty():
            return
        frequent = materialize(_frequent_tokens(lines, rules))
        is_recounted = True


def _judge(
    lines: DataFrame, frequent: DataFrame, share: float, rules: TemplateRules
) -> DataFrame:
    """The ``template`` of each ``wording`` with enough frequent tokens, and its ``branch`` should its leaf be split.

    Of the commonest tokens that a line needs to be generalised, the rarest tells how many lines can be like it.
    A constant is in a ``share`` of that ``cluster``, whatever else the leaf holds. The branch goes by a token of about
    that count which at most half of the leaf has, and is null if there is none.
    """
    wordings = lines.select("leaf", "wording", "line").distinct()
    # Tokens are joined by a hash, and a hit's count and place are ranked as one number, since numbers sort fastest.
    slot = F.xxhash64(*_TOKEN_POSITION_KEY).alias("slot")
    size = F.col("size")
    frequent = prefilter_by_keys(frequent, lines, ["leaf"]).select(
        slot, "leaf", "lines"
    )
    placed = _explode_tokens(wordings).select(slot, "leaf", "wording", "size", "place")
    hits = lookup_join(placed, frequent, ["slot", "leaf"], "inner", spread_by="wording")
    ranked = F.sort_array(
        F.collect_list(F.col("lines") * size + F.col("place")), asc=False
    ).alias("ranked")
    wordings = wordings.join(hits.groupBy("wording", "size").agg(ranked), "wording")
    wordings = wordings.where(_is_similar(F.size("ranked"), size, rules))

    def lines_at(rank: Column | int) -> Column:
        return F.call_function("div", F.get("ranked", rank), size)

    def commonest_within(most_lines: Column) -> Column:
        return let(
            (most_lines + 1) * size,
            lambda bound: F.get(F.filter("ranked", lambda hit: hit < bound), 0),
        )

    def spelled(places: Column) -> Column:
        def after_gap(place: Column, number: Column) -> Column:
            gap = place - F.coalesce(F.get(places, number - 1) + 1, F.lit(0))
            token = F.get("tokens", place)
            return F.when(gap == 0, token).otherwise(
                F.concat(F.repeat(F.lit(f"{WILDCARD} "), gap), token)
            )

        rest = F.repeat(
            F.lit(f" {WILDCARD}"), size - F.coalesce(F.array_max(places) + 1, F.lit(0))
        )
        return F.ltrim(
            F.concat(F.array_join(F.transform(places, after_gap), " "), rest)
        )

    cluster = lines_at(_min_constant_tokens(size, rules) - 1)
    half = F.shiftright(lines_at(0), 1)
    constants = let(
        F.ceil(cluster * share) * size,
        lambda bar: F.filter("ranked", lambda hit: hit >= bar),
    )
    places = F.sort_array(F.transform(constants, lambda hit: (hit % size).cast("int")))
    pivot = (
        F.coalesce(commonest_within(F.least(cluster, half)), commonest_within(half))
        % size
    ).cast("int")
    wordings = wordings.withColumn("tokens", F.split("line", " "))
    wordings = wordings.withColumns({"general": let(places, spelled), "pivot": pivot})
    template = (
        F.when(_has_words(F.col("general")), F.col("general"))
        .otherwise(F.col("line"))
        .alias("template")
    )
    branch = F.when(
        F.col("pivot").isNotNull(),
        F.xxhash64("leaf", "pivot", F.get("tokens", F.col("pivot"))),
    )
    judged = wordings.select("wording", template, branch.alias("branch"))
    return judged.withColumn("template_id", F.xxhash64("template"))


def _split_unmatched_leaves(lines: DataFrame) -> DataFrame:
    """``lines`` with their branch as their leaf, unless some of the leaf was taken and a recount may find more.

    Lines without a branch stay together. A leaf that nothing leaves has no more to give, and is left out.
    """
    changes = [
        (F.count("documents") > 0).alias("is_thinned"),
        (F.count("branch") > 0).alias("is_split"),
    ]
    changed = materialize(
        lines.groupBy("leaf").agg(*changes).where("is_thinned OR is_split")
    )
    lines = lookup_join(lines, changed, ["leaf"], "inner", _line_key())
    leaf = F.coalesce(F.when(~F.col("is_thinned"), F.col("branch")), "leaf")
    return lines.withColumn("leaf", leaf).drop("is_thinned", "is_split")


def _min_constant_tokens(size: Column, rules: TemplateRules) -> Column:
    return F.greatest(
        F.lit(rules.leading_tokens + 1), F.ceil(size * rules.min_similarity)
    ).cast("int")


def _is_similar(constants: Column, size: Column, rules: TemplateRules) -> Column:
    return constants >= _min_constant_tokens(size, rules)


def _has_words(template: Column) -> Column:
    return ~template.startswith(WILDCARD) | (
        F.replace(F.concat(template, F.lit(" ")), F.lit(f"{WILDCARD} ")) != ""
    )
