"""Write web pages as WARC archives, deduplicating payloads with revisit records.

Records are built with SQL functions and written by Spark's built-in text sink, which commits each task's file only
once. Each file is a single gzip stream; :mod:`guestkeep.llm.warc` makes these files seekable.
"""

from __future__ import annotations

import string
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guestkeep.functions.draws import name_uuid
from guestkeep.llm.columns import (
    DOC_KEY_COLUMNS,
    MAX_ID,
    valid_utf8_text,
    text_or_empty,
)
from guestkeep.llm.warc_records import RECORD_END
from guestkeep.operators.joins import SALT, WAYS, lookup_join, salt_hot_keys
from guestkeep.operators.key_filters import prefilter_by_keys, named_by, not_named_by
from guestkeep.sources.scratch import materialize, short_lived_tables

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def base32_sha1(payload: Column) -> Column:
    """Return the Base32 SHA-1 digest used in WARC files, converting ten hex digits to eight Base32 digits at a time."""
    chunks = [
        F.lpad(F.conv(F.substring(F.sha1(payload), start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    digits = string.digits + string.ascii_uppercase
    return F.translate(
        F.concat(*chunks), digits[:32], string.ascii_uppercase + "234567"
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    fetched_at: datetime,
    min_revisit_bytes: int = 0,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one WARC 1.1 record per row to a new ``output_dir``, as one gzip stream per task. ``fetched_at`` is UTC.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest id is written as a
    response, and the rest as revisit records that refer to it and have no payload. The id is stored in the ``Page-ID``
    extension field; a null id sorts last and the field is omitted. A null URL or text is treated as empty, and spaces
    and control characters in URLs are percent-encoded. Payloads are written in full regardless of length or content.
    Duplicate rows each get a record, other columns are ignored, and empty input produces an archive with no records.
    """
    html = text_or_empty(html_column)
    normalized = pages.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(MAX_ID)).alias("id"),
        F.xxhash64(text_or_empty(url_column), html).alias("variant"),
        _escape_url(valid_utf8_text(url_column)).alias("url"),
        html.alias("html"),
    )
    metadata = {"digest": base32_sha1(F.col("html")), "size": F.octet_length("html")}
    duplicates = _find_duplicate_payloads(
        normalized.withColumns(metadata).where(F.col("size") >= min_revisit_bytes)
    )

    # Shuffle the payload only for the first page of each duplicate group, since revisit records don't need it.
    is_first = F.col("place") == F.col("first.place")
    originals = named_by(
        normalized, duplicates.where(is_first), DOC_KEY_COLUMNS
    ).dropDuplicates(DOC_KEY_COLUMNS)
    responses = (
        not_named_by(normalized, duplicates, DOC_KEY_COLUMNS)
        .unionByName(originals)
        .withColumns(metadata)
    )
    date = F.lit(f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}")
    revisit_fields = {
        "WARC-Profile": F.lit(_REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(date, "first.id", "first.variant", F.lit(0)),
        "WARC-Refers-To-Target-URI": F.col("first.url"),
        "WARC-Refers-To-Date": date,
    }
    records = responses.select(
        _build_record("response", date, F.lit(0), F.col("html"), {})
    )
    records = records.union(
        duplicates.where(~is_first).select(
            _build_record("revisit", date, "repeat", F.lit(""), revisit_fields)
        )
    )
    options = {
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        "lineSep": RECORD_END.decode(),
    }
    records.write.options(**options).text(output_dir)


def _find_duplicate_payloads(df: DataFrame) -> DataFrame:
    """Return rows that share a payload, dropping the payload and adding each group's ``first`` row as a struct.

    Rows with the same id, URL and payload get distinct positive ``repeat`` numbers. Hot keys are salted across several
    tasks, which assign interleaved numbers.
    """
    with short_lived_tables() as keep:
        # Compare payloads by SHA-256, because SHA-1 collisions can be crafted.
        extra_columns = {
            "content": F.unhex(F.sha2("html", 256)),
            "place": F.monotonically_increasing_id(),
        }
        hashed = materialize(df.withColumns(extra_columns).drop("html"))
        first = F.min(F.struct(*DOC_KEY_COLUMNS, "url", "place")).alias("first")
        groups = materialize(
            hashed.groupBy("content")
            .agg(first, F.count("*").alias("pages"))
            .where("pages > 1")
        )
        salted = prefilter_by_keys(
            salt_hot_keys(hashed, DOC_KEY_COLUMNS, "place"), groups, ["content"]
        )
        salted = salted.withColumnsRenamed({SALT: "share", WAYS: "shares"})
        duplicates = lookup_join(
            salted, groups, ["content"], "inner", spread_by="place"
        )
        row_number = (
            F.row_number()
            .over(Window.partitionBy(*DOC_KEY_COLUMNS, "share").orderBy("place"))
            .cast("long")
        )
        return keep(
            duplicates.withColumn(
                "repeat", row_number * F.col("shares") + F.col("share")
            )
        )


def _escape_url(url: Column) -> Column:
    """Percent-encode spaces and control characters, since a line break would terminate the header field."""
    unsafe_pattern = r"[\x00-\x20\x7F]"

    def escape_char(char: Column) -> Column:
        return F.when(
            char.rlike(unsafe_pattern), F.format_string("%%%02X", F.ascii(char))
        ).otherwise(char)

    return F.when(
        url.rlike(unsafe_pattern),
        F.array_join(F.transform(F.split(url, ""), escape_char), ""),
    ).otherwise(url)


def _record_id(*parts: str | Column) -> Column:
    return F.concat(F.lit("<urn:uuid:"), name_uuid(*parts), F.lit(">"))


def _build_record(
    warc_type: str,
    date: Column,
    occurrence: str | Column,
    payload: Column,
    extra_fields: dict[str, Column],
) -> Column:
    http_header = F.format_string(_HTTP_HEADER, "size")
    fields = {
        "WARC-Type": F.lit(warc_type),
        "WARC-Record-ID": _record_id(date, *DOC_KEY_COLUMNS, occurrence),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        **extra_fields,
        "Page-ID": F.nullif(F.col("id"), F.lit(MAX_ID)).cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (F.octet_length(http_header) + F.octet_length(payload)).cast(
            "string"
        ),
    }
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        *[F.concat(F.lit(f"{name}: "), fields[name]) for name in fields],
    )
    return F.concat(header, F.lit("\r\n\r\n"), http_header, payload).alias("record")
