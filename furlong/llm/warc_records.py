"""Serialise and parse web pages as WARC 1.1 records. Each record is a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import io
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa

PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
    }
)

VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_END = b"\r\n\r\n"

# WARC requires a target URI, so pages without a URL use this placeholder.
PLACEHOLDER_URI = "about:invalid"

COMPRESSION_LEVEL = 4
GZIP_WBITS = 16 + zlib.MAX_WBITS


def build_info_record(collection: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(collection, date),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        headers, f"format: WARC File Format 1.1\r\nisPartOf: {collection}\r\n".encode()
    )


def build_page_records(
    pages: Iterable[dict], collection: str, date: str
) -> Iterator[tuple[int, bytes]]:
    """Yield each page's id and record. Duplicates must be adjacent to get distinct record ids."""
    for (page_id, _), duplicates in groupby(pages, itemgetter("page_id", "variant")):
        for occurrence, page in enumerate(duplicates):
            yield page_id, _build_page_record(page, occurrence, collection, date)


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Parse response and revisit records from a decompressed stream, verifying block digests."""
    while first_line := stream.readline():
        if first_line.rstrip() != VERSION.encode():
            raise ValueError(f"expected a record, found {first_line[:40]!r}")
        headers = _read_headers(stream)
        block = stream.read(int(headers["Content-Length"]))
        has_terminator = stream.read(len(RECORD_END)) == RECORD_END
        if not has_terminator or _compute_digest(block) != headers["WARC-Block-Digest"]:
            raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
        if headers["WARC-Type"] != "warcinfo":
            yield _parse_page(headers, io.BytesIO(block))


def _build_page_record(
    page: dict, occurrence: int, collection: str, date: str
) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = _compute_digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(
            collection, date, page["page_id"], digest, occurrence
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    response_head = _encode_headers("HTTP/1.1 200 OK", http_headers)
    if not original:
        return _build_record(headers, response_head + payload)
    headers |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(
            collection, date, original["page_id"], digest, 0
        ),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _build_record(headers, response_head)


def _parse_page(headers: dict[str, str], block: BinaryIO) -> dict:
    block.readline()
    http_headers = _read_headers(block)
    page_id, refers_to = (
        headers.get(name) for name in ("Page-ID", "Refers-To-Page-ID")
    )
    target_uri = headers["WARC-Target-URI"]
    digest = headers["WARC-Payload-Digest"]
    return {
        "page_id": page_id and int(page_id),
        "url": None if target_uri == PLACEHOLDER_URI else target_uri,
        "record_id": headers["WARC-Record-ID"],
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload": block.read() if headers["WARC-Type"] == "response" else None,
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": base64.b32decode(digest.removeprefix("sha1:")).hex(),
    }


def _build_record(headers: dict, block: bytes) -> bytes:
    headers = headers | {
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Length": len(block),
    }
    record = _encode_headers(VERSION, headers) + block + RECORD_END
    return zlib.compress(record, COMPRESSION_LEVEL, GZIP_WBITS)


def _encode_headers(first_line: str, headers: dict) -> bytes:
    fields = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    return "\r\n".join([first_line, *fields, "", ""]).encode()


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(": ")
        headers[name] = value
    return headers


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters in the URL."""
    return quote(url, safe=string.punctuation) if url else PLACEHOLDER_URI


def _compute_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _make_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, parts))).urn}>"
