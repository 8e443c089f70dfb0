"""Parsing and serialization of WARC records (ISO 28500), and decoding of the HTTP responses they contain."""

import base64
import hashlib
import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple

from ledgercast.llm.archives.zip_directory import ArchiveError

_GZIP = zlib.MAX_WBITS | 16
_GZIP_OR_ZLIB = zlib.MAX_WBITS | 32
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


class Record(NamedTuple):
    """A WARC record with lowercase header names. ``body`` is the raw payload as transmitted, which digests cover."""

    headers: Mapping[str, str]
    http_headers: Mapping[str, str]
    body: bytes

    def payload(self) -> bytes:
        """Return the body with its transfer and content encodings decoded."""
        is_chunked = "chunked" in self.http_headers.get("transfer-encoding", "").lower()
        body = _decode_chunked_body(self.body) if is_chunked else self.body
        is_compressed = self.http_headers.get("content-encoding", "").lower() in (
            "gzip",
            "deflate",
        )
        return zlib.decompress(body, _GZIP_OR_ZLIB) if is_compressed and body else body


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(
    headers: Mapping[str, object], block: bytes, compression_level: int = 3
) -> bytes:
    """Serialize a record as a standalone gzip stream to allow random access. Headers set to None are omitted."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    header_bytes = (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
    )
    return zlib.compress(
        b"".join([header_bytes, block, b"\r\n\r\n"]), compression_level, _GZIP
    )


def parse_record(data: bytes) -> Record:
    """Parse a single gzip-compressed or uncompressed WARC record."""
    data = zlib.decompress(data, _GZIP) if data.startswith(b"\x1f\x8b") else data
    if not data.startswith(b"WARC/"):
        raise ArchiveError("no WARC record begins here")
    headers, rest = _split_head(data)
    content_length = headers.get("content-length", "")
    if not content_length.isdecimal() or int(content_length) > len(rest):
        raise ArchiveError("the record is cut short")
    block = rest[: int(content_length)]
    is_http = headers.get("content-type", "").startswith("application/http")
    return (
        Record(headers, *_split_head(block)) if is_http else Record(headers, {}, block)
    )


def _split_head(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into parsed headers and the remaining bytes, skipping the start line."""
    header_bytes, *rest = _BLANK_LINE.split(message, maxsplit=1)
    header_lines = re.sub(
        r"\r?\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\n")[1:]
    fields = (line.partition(":") for line in header_lines)
    return {name.lower(): value.strip() for name, _, value in fields}, b"".join(rest)


def _decode_chunked_body(body: bytes) -> bytes:
    chunks, position = [], 0
    while (line_end := body.find(b"\r\n", position)) >= 0:
        size = int(body[position:line_end].partition(b";")[0], 16)
        if size <= 0:
            break
        chunks.append(body[line_end + 2 : line_end + 2 + size])
        position = line_end + size + 4
    return b"".join(chunks)
