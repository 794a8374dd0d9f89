"""Byte-level compression and parsing of WARC 1.1 records."""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from typing import BinaryIO

# The line separator that Spark's text writer appends to each record; see ``gzip_member``.
GZIP_MEMBER_TERMINATOR = "\0"

_COMPRESSION_LEVEL = 3


def gzip_member(record: bytes) -> bytes:
    """Compress a record as a standalone gzip member and strip the trailing zero byte.

    Spark's text writer restores that byte as its line separator, which lets archives use its commit
    protocol and any supported file system. The member of a very large record may end in a nonzero
    byte, in which case an empty member is appended first.
    """
    member = gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and payload of each record in a plain or gzipped archive.

    Field names are lowercased. The payload excludes the HTTP header, if the record has one.
    Raises an exception if the archive is corrupt.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected the start of a record, found {line[:40]!r}")
        fields = _read_header_fields(stream)
        length = int(fields["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        is_http = fields.get("content-type", "").startswith("application/http")
        yield fields, block.partition(b"\r\n\r\n")[2] if is_http else block


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name:
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    return fields
