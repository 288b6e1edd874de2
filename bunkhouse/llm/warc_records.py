"""Serialize and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

import gzip
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

_VERSION = b"WARC/1.1"
_LINE_END = b"\r\n"
_COMPRESSION_LEVEL = 6
# RFC 3986 reserved characters, plus "%" to avoid double-encoding existing escapes.
_URI_PUNCTUATION = ":/?#[]@!$&'()*+,;=%"


def digest(content: bytes) -> str:
    """Return the Base32 SHA-1 digest with the algorithm prefix used in WARC headers."""
    return f"sha1:{b32encode(sha1(content).digest()).decode()}"


def record_id(*key_parts: object) -> str:
    """Derive a deterministic record id from ``key_parts``, so that reruns write identical bytes."""
    return f"<{uuid5(NAMESPACE_URL, repr(key_parts)).urn}>"


def encode_target_uri(url: str | None) -> str:
    """Percent-encode a URL for use in a header. A missing URL becomes ``about:blank``."""
    return quote(url or "about:blank", safe=_URI_PUNCTUATION)


def format_header(start_line: bytes, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, including the terminating blank line."""
    return _LINE_END.join(
        [
            start_line,
            *(f"{name}: {value}".encode() for name, value in fields.items()),
            b"",
            b"",
        ]
    )


def read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the next blank line, keyed by lowercase name."""
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def build_compressed_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Build a gzip-compressed record, adding the block's length and digest to the header."""
    header = format_header(
        _VERSION,
        {**fields, "WARC-Block-Digest": digest(block), "Content-Length": len(block)},
    )
    return gzip.compress(header + block + 2 * _LINE_END, _COMPRESSION_LEVEL, mtime=0)


def read_records(compressed_stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and block. A truncated or corrupt record raises an error."""
    with gzip.GzipFile(fileobj=compressed_stream, mode="rb") as stream:
        while version := stream.readline():
            if version != _VERSION + _LINE_END:
                raise ValueError(f"A record starts with {version[:40]!r}.")
            fields = read_header_fields(stream)
            block = stream.read(int(fields["content-length"]))
            if (
                digest(block) != fields["warc-block-digest"]
                or stream.read(4) != 2 * _LINE_END
            ):
                raise ValueError(f"Record {fields['warc-record-id']} is damaged.")
            yield fields, block
