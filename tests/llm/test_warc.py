"""Tests that WARC archives round-trip losslessly and are readable with standard gzip."""

import gzip
import json
import random
import zlib
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from guestkeep.llm.warc import (
    INDEX_SUFFIX,
    normalise_archives,
    read_index,
    read_records,
)
from guestkeep.llm.warc_records import extract_verified_payload
from guestkeep.llm.warc_writer import write_archives
from guestkeep.session import create_small_df
from tests.llm.support import assert_same_multiset, with_colliding_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def round_trip(spark, pages, base_dir, **options):
    write_archives(
        pages, f"{base_dir}/raw files", datetime(2025, 1, 2, 3, 4, 5), **options
    )
    normalise_archives(spark, f"{base_dir}/raw files", f"{base_dir}/100% seekable")
    return read_records(read_index(spark, f"{base_dir}/100% seekable")).collect()


def make_warc_record(record_type, block):
    # A synthetic record with a folded header field.
    header = (
        b"WARC/1.0\r\nwarc-type: %s\r\nNote: a\r\n b\r\nContent-Length: %d\r\n\r\n"
        % (record_type, len(block))
    )
    return header + block + b"\r\n\r\n"


def test_edge_case_pages_round_trip_and_duplicates_become_revisits(
    spark, tmp_path, as_if_large
):
    warc_like_text = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00é😀"
    long_html = "<p>long</p>" * 400_000
    # (page_id, URL, HTML, expected URL, expected payload, ID of the page that a revisit refers to)
    cases = [
        (9, "http://a.example/", "same", "http://a.example/", None, "2"),
        (2, "http://b.example/", "same", "http://b.example/", "same", None),
        (None, None, "same", "", None, "2"),
        (
            3,
            "http://c.example/a b\r\nX: é",
            warc_like_text,
            "http://c.example/a%20b%0D%0AX:%20é",
            warc_like_text,
            None,
        ),
        (4, "u", None, "u", "", None),
        (5, "u", "", "u", None, "4"),
        (6, "u", long_html, "u", long_html, None),
        (6, "u", long_html, "u", None, "6"),
    ]
    pages = with_colliding_columns(
        create_small_df(spark, [case[:3] for case in cases], PAGES_SCHEMA).repartition(
            3
        ),
        "size",
        "digest",
    )
    records = round_trip(spark, pages, tmp_path)
    page_id_by_record_id = {row.record_id: row.page_id for row in records}
    assert len(page_id_by_record_id) == len(cases) and {
        row.date for row in records
    } == {"2025-01-02T03:04:05Z"}
    assert all(
        (row.record_type == "revisit") == (row.payload is None) for row in records
    )
    assert_same_multiset(
        [
            (row.page_id, row.url, row.payload, page_id_by_record_id.get(row.refers_to))
            for row in records
        ],
        [
            (n and str(n), url, text if text is None else text.encode(), refers_to)
            for n, _, _, url, text, refers_to in cases
        ],
    )


def test_heavily_duplicated_row_gets_one_response_and_distinct_record_ids(
    spark, tmp_path, as_if_large
):
    rows = [(n, "u", f"page {n}") if n % 3 else (0, "u", "again") for n in range(6000)]
    records = round_trip(
        spark, create_small_df(spark, rows, PAGES_SCHEMA).repartition(3), tmp_path
    )
    (response_id,) = [row.record_id for row in records if row.payload == b"again"]
    assert len({row.record_id for row in records}) == len(records) == 6000
    assert [row.refers_to for row in records if row.record_type == "revisit"] == [
        response_id
    ] * 1999


def test_small_payloads_are_always_responses(spark, tmp_path):
    pages = create_small_df(
        spark,
        [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")],
        PAGES_SCHEMA,
    )
    records = round_trip(spark, pages, tmp_path, min_revisit_bytes=4)
    assert [row.page_id for row in records if row.record_type == "revisit"] == ["4"]


def test_empty_input(spark, tmp_path):
    assert round_trip(spark, create_small_df(spark, [], PAGES_SCHEMA), tmp_path) == []


def test_each_record_is_a_gzip_member_at_its_indexed_offset(spark, tmp_path):
    random_bytes = random.Random(0).randbytes(3 << 20)
    records = [
        make_warc_record(b"warcinfo", b""),
        make_warc_record(b"resource", random_bytes),
        make_warc_record(b"metadata", b"x"),
    ]
    raw_warc = b"".join(records)
    variants = {
        "one": gzip.compress(raw_warc),
        "two": gzip.compress(raw_warc[:99]) + gzip.compress(raw_warc[99:]),
        "plain": raw_warc,
    }
    for name, content in variants.items():
        (tmp_path / "in" / name).mkdir(parents=True)
        (tmp_path / "in" / name / "crawl.warc.gz").write_bytes(content)
    for _ in range(2):
        report = normalise_archives(spark, f"{tmp_path}/in/*", f"{tmp_path}/out")
        assert [row.records for row in report.collect()] == [3] * 3

    assert len(list((tmp_path / "out").iterdir())) == 6
    for archive in (tmp_path / "out").glob("*.warc.gz"):
        content, index = (
            archive.read_bytes(),
            archive.with_name(archive.name + INDEX_SUFFIX).read_text(),
        )
        members = [
            content[entry["offset"] :][: entry["length"]]
            for entry in map(json.loads, index.splitlines())
        ]
        assert [
            zlib.decompress(member, 31) for member in members
        ] == records and b"".join(members) == content
    metadata_index = read_index(spark, f"{tmp_path}/out").where(
        "record_type = 'metadata'"
    )
    assert [row.payload for row in read_records(metadata_index).collect()] == [b"x"] * 3


# Synthetic, deliberately corrupt archives.
@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(make_warc_record(b"resource", b"abc"))[:-9],
        make_warc_record(b"resource", b"abc")[:-6],
        b"<html>",
    ],
    ids=len,
)
def test_corrupt_archive_fails_and_leaves_no_output(spark, tmp_path, content):
    (tmp_path / "broken.warc.gz").write_bytes(content)
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="broken.warc.gz can't be normalised"
    ):
        normalise_archives(spark, f"{tmp_path}/broken.warc.gz", f"{tmp_path}/out")
    assert not list((tmp_path / "out").glob("broken*"))


def test_rejects_payload_digest_mismatch():
    with pytest.raises(ValueError, match="digest"):
        extract_verified_payload(
            b"changed", {"warc-payload-digest": "sha1:" + "A" * 32}
        )
