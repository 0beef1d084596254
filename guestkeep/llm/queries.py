"""Jobs that run each operator on a data directory with its production settings, plus equivalent DuckDB queries where
the result can be expressed in SQL."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.llm.columns import collapse_whitespace, text_or_empty
from guestkeep.llm.exact_copies import find_exact_duplicates
from guestkeep.llm.jaccard_join import find_near_duplicates
from guestkeep.llm.line_crf import LineCrf
from guestkeep.llm.line_templates import drop_template_lines
from guestkeep.llm.mixing import mix_sources
from guestkeep.llm.packing import pack_sequences
from guestkeep.llm.quality import GOOD_SCORE, fit_quality_model, score_quality
from guestkeep.llm.token_counts import count_tokens
from guestkeep.llm.url_filter import ALLOW, BLOCK, classify_urls
from guestkeep.llm.vector_search import nearest_by_inner_product
from guestkeep.llm.warc import normalise_archives, read_index, read_records
from guestkeep.llm.warc_writer import base32_sha1, write_archives
from guestkeep.operators.joins import lookup_join
from guestkeep.session import create_small_df
from guestkeep.settings import REPORT_TIME
from guestkeep.sources.scratch import materialize, new_folder

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
NEIGHBOURS = 20
# Vectors whose id is a multiple of this value are used as queries.
QUERY_STEP = 20
# Host, path and verdict of each URL rule.
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def vocabulary_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds the limit, and how many characters fit."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        vocabulary_path(tokenizer_dir),
        TOKEN_LIMIT,
    )
    n_bytes = F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes")
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts_df.select("doc_id", n_bytes, "n_tokens", over_limit, "fitting_chars")


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
    sha256(spaced) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS spaced FROM documents)
WINDOW copies AS (PARTITION BY spaced)
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, whether it is kept, and its whitespace-normalised text digest."""
    digest = F.sha2(collapse_whitespace(text_or_empty("text")), 256).alias(
        "text_sha256"
    )
    groups_df = find_exact_duplicates(
        read_table(spark, data_dir, "documents").select("doc_id", "text", digest)
    )
    return groups_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', unnest(words[:greatest(len(words) - 2, 1)]), unnest(words[2:greatest(len(words) - 1, 2)]),
            unnest(words[3:])) AS shingle
    FROM worded
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 90 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, n_shingles, (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id
FROM sizes
"""


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's three-word shingle count and its connected component at 90% Jaccard similarity."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, percent=90
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out to evaluate the quality model."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_quality_model(spark: SparkSession, data_dir: str) -> LineCrf:
    train_labels_df = read_table(spark, data_dir, "labels").where(~is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), train_labels_df)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label, and the lines that lower the score."""
    scored_df = score_quality(
        read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "bad_lines"
    )


TEXTS_WITHOUT_TEMPLATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), lines AS (
    SELECT doc_id, line_no,
        [if(regexp_matches(t, '[0-9@]|://'), '<*>', t) FOR t IN regexp_extract_all(line, '[^\x20\x09-\x0D]+')] AS tokens
    FROM split
), placed AS (
    SELECT doc_id, line_no, len(tokens) AS size, tokens[1:2] AS head, unnest(tokens) AS token,
        generate_subscripts(tokens, 1) AS place
    FROM lines
), counted AS (
    SELECT doc_id, line_no, concat(size, ' ', array_to_string(head, ' ')) AS leaf, if(size > 50, 2, 10) AS needed,
        greatest(3, (size + 1) // 2) AS fewest, list(token ORDER BY place) AS tokens, list(n ORDER BY place) AS counts
    FROM (SELECT *, count(*) OVER (PARTITION BY size, head, place, token) AS n FROM placed)
    GROUP BY doc_id, line_no, size, head HAVING bool_or(token <> '<*>')
), generalised AS (
    SELECT *, greatest(needed, counts[1] * 0.2::DOUBLE) AS bar,
        [if(counts[p] >= bar, tokens[p], '<*>') FOR p IN range(1, len(tokens) + 1)] AS general
    FROM counted
), by_leaf AS (
    SELECT *, if(len([n FOR n IN counts IF n >= bar]) >= fewest AND list_distinct(general) <> ['<*>'], general, tokens)
        AS template
    FROM generalised
), passes AS (
    SELECT doc_id, line_no, leaf, needed, fewest, tokens, counts, 1 AS pass, NULL::VARCHAR[] AS taken_by FROM by_leaf
    QUALIFY template = tokens OR count(DISTINCT doc_id) OVER (PARTITION BY template) < needed
    UNION ALL (
        WITH clustered AS (
            SELECT *, list_reverse_sort(counts)[fewest] AS cluster, range(1, len(tokens) + 1) AS places
            FROM passes WHERE taken_by IS NULL
        ), judged AS (
            SELECT *, greatest(needed, cluster * if(pass = 1, 0.2, 1)::DOUBLE) AS bar,
                [if(counts[p] >= bar, tokens[p], '<*>') FOR p IN places] AS general,
                list_reverse_sort([[(counts[p] <= cluster)::BIGINT, counts[p], p]
                    FOR p IN places IF counts[p] >= needed AND 2 * counts[p] <= counts[1]])[1][3] AS fork
            FROM clustered WHERE cluster >= needed
        ), tried AS (
            SELECT * REPLACE (if(count(DISTINCT doc_id) OVER (PARTITION BY template) >= needed, template, NULL)
                AS taken_by)
            FROM (SELECT *, if(list_distinct(general) <> ['<*>'], general, tokens) AS template FROM judged)
        ), moved AS (
            SELECT * REPLACE (CASE WHEN pass = 1 OR count(taken_by) OVER (PARTITION BY leaf) > 0 THEN leaf
                WHEN fork IS NOT NULL THEN leaf || ' ' || fork || ' ' || tokens[fork]
                WHEN count(fork) OVER (PARTITION BY leaf) > 0 THEN leaf END AS leaf)
            FROM tried
        ), recounted AS (
            SELECT *, count(*) OVER (PARTITION BY leaf, is_taken, place, token) AS n
            FROM (SELECT doc_id, line_no, leaf, needed, fewest, pass, taken_by IS NOT NULL AS is_taken,
                unnest(coalesce(taken_by, tokens)) AS token, unnest(places) AS place FROM moved WHERE leaf IS NOT NULL)
        )
        SELECT doc_id, line_no, leaf, needed, fewest, list(token ORDER BY place), list(n ORDER BY place), pass + 1,
            list(token ORDER BY place) FILTER (is_taken)
        FROM recounted GROUP BY doc_id, line_no, leaf, needed, fewest, pass
    )
), templates AS (
    SELECT doc_id, line_no, needed, coalesce(taken_by, template) AS template
    FROM by_leaf
    LEFT JOIN (SELECT doc_id, line_no, taken_by FROM passes WHERE taken_by IS NOT NULL) USING (doc_id, line_no)
), doomed AS (
    SELECT doc_id, line_no, template FROM templates
    WINDOW users AS (PARTITION BY template)
    QUALIFY count(DISTINCT doc_id) OVER users >= needed AND doc_id > min(doc_id) OVER users
), rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (template IS NULL), '') AS text,
        count(template) AS dropped_lines
    FROM split LEFT JOIN doomed USING (doc_id, line_no) GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(dropped_lines, 0)::INTEGER AS dropped_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""


def texts_without_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with recurring template lines removed, and the number of lines dropped."""
    return drop_template_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        min(page_id) OVER (PARTITION BY payload) AS first_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(
        [('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567')[('0b' || bits[i:i + 4])::INTEGER + 1] FOR i IN range(1, 161, 5)], ''
    ) AS payload_digest,
    if(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to
FROM payloads
"""


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, normalise the archives, and summarise each record read back by offset."""
    base_dir = output_dir or new_folder(spark, "archives")
    write_archives(
        read_table(spark, data_dir, "pages"), f"{base_dir}/streams", REPORT_TIME
    )
    normalise_archives(spark, f"{base_dir}/streams", f"{base_dir}/seekable")
    records_df = read_records(read_index(spark, f"{base_dir}/seekable")).withColumns(
        {
            "page_id": F.col("page_id").cast("long"),
            "payload_bytes": F.octet_length("payload").cast("long"),
            "payload_digest": base32_sha1(F.col("payload")),
        }
    )
    output_columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    records_df = materialize(
        records_df.select(
            *output_columns, F.coalesce("refers_to", "record_id").alias("response")
        )
    )

    # Revisit records take their payload size and digest from the response they refer to.
    responses_df = records_df.where("record_type = 'response'")
    originals_df = responses_df.withColumnRenamed("page_id", "refers_to").drop(
        "record_type"
    )
    revisits_df = records_df.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    revisits_df = lookup_join(
        revisits_df, originals_df, ["response"], "left", spread_by="page_id"
    )
    return responses_df.unionByName(revisits_df, allowMissingColumns=True).select(
        *output_columns, "refers_to"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document's tokens to packed training sequences of 512 to 8,192 tokens."""
    return pack_sequences(
        count_tokens(
            read_table(spark, data_dir, "documents"), vocabulary_path(tokenizer_dir)
        )
    )


NEAREST_EMBEDDINGS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector) AS score
    FROM usable q JOIN usable c ON len(q.vector) = len(c.vector) AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for each embedding whose id is a multiple of 20."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return nearest_by_inner_product(
        vectors_df.where(F.col("vec_id") % QUERY_STEP == 0), vectors_df, NEIGHBOURS
    )


URL_VERDICTS_SQL = f"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}), parsed AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS parts,
        translate(parts['host'], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        parts['path'] AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and allow/block verdict."""
    rules_df = create_small_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules_df
    ).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one epoch of documents in random order, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


JOBS = {
    "Web pages": (archived_pages, url_verdicts),
    "Cleaning": (
        quality_scores,
        texts_without_templates,
        exact_copies,
        near_copies,
        nearest_embeddings,
    ),
    "Training data": (token_counts, source_mix, packed_sequences),
}
