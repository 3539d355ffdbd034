"""Parse and serialize individual WARC 1.1 (ISO 28500) records, and build their index keys."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 3
_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\b", re.IGNORECASE | re.MULTILINE
)
_CHUNK_START = re.compile(rb"(?:\r\n)?([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
_URL_PATTERN = re.compile(r"https?://(?:www\.)?([^/:?#]+)(:\d+)?/?([^#]*)")


class Record(NamedTuple):
    headers: dict[str, str]
    """WARC headers, keyed by lowercase name."""
    payload: bytes
    """The archived content, excluding any HTTP headers."""


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of ``payload`` in uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip stream to allow random access. Headers set to None are omitted."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    raw_headers = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        raw_headers + _BLANK_LINE + block + _BLANK_LINE, _GZIP_LEVEL, _GZIP_WINDOW
    )


def parse_record(data: bytes) -> Record:
    """Parse a single, optionally gzipped record. Raises `ValueError` or `zlib.error` if it is corrupt."""
    if data.startswith(_GZIP_MAGIC):
        data = zlib.decompress(data, _GZIP_WINDOW)
    raw_headers, _, body = data.partition(_BLANK_LINE)
    if not raw_headers.startswith(b"WARC/"):
        raise ValueError("this is not a WARC record")
    lines = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(headers.get("content-length", -1))
    if not 0 <= length <= len(body):
        raise ValueError("the record is cut off")
    is_http = headers.get("content-type", "").startswith("application/http")
    return Record(headers, _http_body(body[:length]) if is_http else body[:length])


def _http_body(message: bytes) -> bytes:
    """Return the body with chunked transfer encoding removed. Many crawlers dechunk it but keep the header."""
    raw_headers, _, body = message.partition(_BLANK_LINE)
    if not _CHUNKED.search(raw_headers) or not _CHUNK_START.match(body):
        return body
    chunks, end = [], 0
    while (chunk_header := _CHUNK_START.match(body, end)) and (
        size := int(chunk_header[1], 16)
    ):
        end = chunk_header.end() + size
        chunks.append(body[chunk_header.end() : end])
    return b"".join(chunks)


def index_key(url: str) -> str:
    """Return a SURT-style key for ``url``, with the host labels reversed so that a site's pages sort together."""
    match = _URL_PATTERN.match(url.lower())
    if not match:
        return url.lower()
    host, port, path_and_query = match.groups("")
    return f"{','.join(reversed(host.split('.')))}{port})/{path_and_query}"
