"""Make WARC archives seekable and read them in parallel.

An archive compressed as a single gzip stream, as written by ``gzip`` or Spark, is not splittable: one task must read
it from the start. :func:`normalise_archives` decompresses such a file once and writes each record as a separate gzip
member, with a sidecar index of offsets. Records can then be fetched individually, by any number of tasks per archive.

Archives are streamed through PyArrow, so they must be on a file system it supports: a shared mount, HDFS, S3, GCS or
Azure.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from guestkeep.llm.warc_records import (
    RECORD_END,
    iter_block_chunks,
    extract_verified_payload,
    read_next_header,
)
from guestkeep.sources import files
from guestkeep.sources.scratch import materialize

INDEX_SUFFIX = ".index.jsonl"
COMPRESSION_LEVEL = 4

# Maps each index column to the WARC header field it is copied from.
_INDEXED_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "url": "warc-target-uri",
    "date": "warc-date",
    "stated_digest": "warc-payload-digest",
    "page_id": "page-id",
}
_LOCATION_FIELDS = {"archive": pa.string(), "offset": pa.int64(), "length": pa.int64()}
_INDEX_SCHEMA = pa.schema(
    {**_LOCATION_FIELDS, **dict.fromkeys(_INDEXED_HEADERS, pa.string())}
)
_RECORD_SCHEMA = _INDEX_SCHEMA.append(pa.field("payload", pa.binary()))
_GZIP_FORMAT = zlib.MAX_WBITS | 16
_BUFFER_BYTES = 2**18
_BATCH_BYTES = 2**23


def normalise_archives(
    spark: SparkSession, source: str, output_dir: str, level: int = COMPRESSION_LEVEL
) -> DataFrame:
    """Rewrite the archives at ``source`` (a file, directory or glob) to ``output_dir`` with one gzip member per record.

    Inputs may be single-member gzip, multi-member gzip or uncompressed. Record bytes and order are preserved, and
    streaming keeps memory use low for files and records of any size. Each output gets a sidecar index with one JSON
    line per record. Returns each file's ``source``, new ``archive`` and number of ``records``, which may be 0.

    Outputs have deterministic names and are written atomically, the index last, so task retries and reruns are
    idempotent. A corrupt archive fails the job with an error naming the file; nothing is skipped.
    """
    filesystem, output_path = files.locate(spark, output_dir)
    filesystem.mkdirs(output_path)
    output_uri = quote(files.qualify_path(spark, output_dir), safe=":/@")

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            # Append a hash of the path so that files with the same name in different directories don't collide.
            stem = path.rpartition("/")[2].partition(".")[0]
            archive_uri = f"{output_uri}/{stem}-{uuid.uuid5(uuid.NAMESPACE_URL, path).hex[:16]}.warc.gz"
            try:
                record_count = _normalise_archive(path, archive_uri, level)
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"{path} can't be normalised: {error}") from error
            yield pa.record_batch(
                {"source": [path], "archive": [archive_uri], "records": [record_count]}
            )

    # Spark lists the files and partitions them by size. It doesn't open them, as the content column isn't selected.
    paths_df = (
        spark.read.format("binaryFile").load(source).select("_metadata.file_path")
    )
    return materialize(
        paths_df.mapInArrow(
            normalise_partition, "source string, archive string, records bigint"
        )
    )


def _normalise_archive(source_uri: str, archive_uri: str, level: int) -> int:
    filesystem, path = _resolve_filesystem(source_uri)
    with (
        io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES) as stream,
        _atomic_write(archive_uri + INDEX_SUFFIX) as index_file,
        _atomic_write(archive_uri) as archive_file,
    ):
        if stream.peek(2).startswith(b"\x1f\x8b"):
            stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), _BUFFER_BYTES)
        offset = record_count = 0
        while parsed_header := read_next_header(stream):
            (header, fields), compressor = parsed_header, zlib.compressobj(
                level, wbits=_GZIP_FORMAT
            )
            chunks = chain([header], iter_block_chunks(stream, fields), [RECORD_END])
            length = sum(
                archive_file.write(compressor.compress(chunk)) for chunk in chunks
            ) + archive_file.write(compressor.flush())
            index_file.write(
                json.dumps(
                    {
                        "offset": offset,
                        "length": length,
                        **_extract_index_fields(fields),
                    }
                ).encode()
                + b"\n"
            )
            offset, record_count = offset + length, record_count + 1
    return record_count


def _extract_index_fields(fields: dict[str, str]) -> dict[str, str]:
    return {
        column: fields[name]
        for column, name in _INDEXED_HEADERS.items()
        if name in fields
    }


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


@contextmanager
def _atomic_write(uri: str) -> Iterator[BinaryIO]:
    """Yield a stream to a temporary file, and rename the file to ``uri`` once the write succeeds."""
    filesystem, path = _resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the sidecar indexes of normalised archives: each record's ``archive``, ``offset``, ``length`` and main
    header fields. Filter the result to fetch only some records, or repartition it to split large archives across
    tasks."""
    index_df = spark.read.json(
        archive_dir,
        from_arrow_schema(_INDEX_SCHEMA),
        pathGlobFilter=f"*{INDEX_SUFFIX}",
        mode="FAILFAST",
    )
    index_path = F.col("_metadata.file_path")
    return index_df.withColumn(
        "archive", F.left(index_path, F.length(index_path) - len(INDEX_SUFFIX))
    )


def read_records(index_df: DataFrame) -> DataFrame:
    """Fetch the records referenced by :func:`read_index` rows, with re-parsed header fields and their ``payload``.

    Revisit records have a null payload. A payload that doesn't match its declared digest raises an error.
    """

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, batch_bytes = [], 0
        for archive_uri, locations in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("archive"),
        ):
            filesystem, path = _resolve_filesystem(archive_uri)
            with io.BufferedReader(
                filesystem.open_input_file(path), _BUFFER_BYTES
            ) as archive_file:
                for location in locations:
                    archive_file.seek(location["offset"])
                    record = io.BytesIO(
                        zlib.decompress(
                            archive_file.read(location["length"]), _GZIP_FORMAT
                        )
                    )
                    fields = read_next_header(record)[1]
                    payload = extract_verified_payload(
                        b"".join(iter_block_chunks(record, fields)), fields
                    )
                    records.append(
                        {
                            **location,
                            **_extract_index_fields(fields),
                            "payload": payload,
                        }
                    )
                    if (batch_bytes := batch_bytes + record.tell()) >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                        records, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    return index_df.select(*_LOCATION_FIELDS).mapInArrow(
        fetch_records, from_arrow_schema(_RECORD_SCHEMA)
    )
