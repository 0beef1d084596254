"""Utilities for splitting a byte stream into WARC records and parsing them."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"
_CHUNK_BYTES = 2**20
_MAX_HEADER_BYTES = 2**24


def read_next_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Return the next record's raw header and its fields keyed by lowercase name, or ``None`` at end of stream."""
    while (line := stream.readline(_MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"A record starts with {line[:40]!r}")
    header, fields, name = bytearray(line), {}, ""
    while (line := stream.readline(_MAX_HEADER_BYTES - len(header))) not in (
        b"\r\n",
        b"\n",
    ):
        if not line.endswith(b"\n"):
            raise ValueError("A record's header has no end")
        header += line
        text = line.decode(errors="replace")
        if text[0] in " \t":
            fields[name] = f"{fields.get(name, '')} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.strip(" \t\r\n")
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("A record has no length")
    return bytes(header + line), fields


def iter_block_chunks(stream: BinaryIO, fields: dict[str, str]) -> Iterator[bytes]:
    """Yield the content block after a header in bounded chunks, using only ``Content-Length`` to find its end."""
    remaining = int(fields["content-length"])
    while remaining:
        if not (chunk := stream.read(min(remaining, _CHUNK_BYTES))):
            raise ValueError("A record is cut short")
        remaining -= len(chunk)
        yield chunk


def extract_verified_payload(block: bytes, fields: dict[str, str]) -> bytes | None:
    """Return the block without its HTTP header, or ``None`` for a revisit record.

    If the record declares a SHA-1 digest and is not marked as truncated, the payload is verified against it.
    """
    if fields.get("warc-type") == "revisit":
        return None
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(b"\r\n\r\n")[2] if is_http else block
    algorithm, _, expected_digest = fields.get("warc-payload-digest", "").partition(":")
    if algorithm.lower() == "sha1" and "warc-truncated" not in fields:
        digest = hashlib.sha1(payload).digest()
        if expected_digest.upper() not in (
            base64.b32encode(digest).decode(),
            digest.hex().upper(),
        ):
            raise ValueError(
                f"The payload of {fields.get('warc-record-id')} doesn't match its digest"
            )
    return payload
