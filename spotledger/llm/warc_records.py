"""Serialisation and parsing of WARC 1.1 records (ISO 28500), uncompressed or as one gzip member per record."""

from __future__ import annotations

import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
GZIP_WBITS = 16 + zlib.MAX_WBITS
INITIAL_READ_BYTES = 4096
# Matches the longest well-formed prefix of a record header: the version, named fields and continuation lines.
HEADER_PATTERN = re.compile(rb"WARC/1\.[01]\r\n(?:(?:[\w-]+:|[ \t])[^\r\n]*\r\n)*+")
PARTIAL_LINE_PATTERN = re.compile(rb"(?:[\w-]*|(?:[\w-]+:|[ \t])[^\r\n]*)\r?")
CONTENT_LENGTH_PATTERN = re.compile(
    rb"\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r", re.IGNORECASE
)


class WarcRecord(NamedTuple):
    """A parsed record: its WARC header ``fields``, ``http`` headers (if any) and ``payload``."""

    fields: dict[str, str]
    http: dict[str, str]
    payload: bytes


def format_record(
    fields: Mapping[str, str], block: bytes, compression: int | None
) -> bytes:
    """Serialise a record as a gzip member at level ``compression``, or uncompressed if that is None."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        f"Content-Length: {len(block)}",
    ]
    record = b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])
    return (
        record
        if compression is None
        else zlib.compress(record, compression, GZIP_WBITS)
    )


class WarcArchive:
    """A random-access archive reader that can probe any offset for the start of a record."""

    def __init__(self, file: pa.NativeFile, compressed: bool) -> None:
        self.file = file
        self.size = file.size()
        self.compressed = compressed
        self._buffered_at, self._buffered = 0, b""

    def buffer(self, start: int, stop: int) -> None:
        """Prefetch a byte range so that its records can be read without further I/O requests."""
        self._buffered_at, self._buffered = start, self._read(
            start, stop - start + INITIAL_READ_BYTES
        )

    def magic_offsets(self, start: int, stop: int) -> list[int]:
        """Return every offset in a range where the magic bytes occur, including inside payloads."""
        magic = GZIP_MAGIC if self.compressed else PLAIN_MAGIC
        data = self._read(start, stop - start + len(magic) - 1)
        return [start + match.start() for match in re.finditer(re.escape(magic), data)]

    def successor(self, offset: int) -> int | None:
        """Return the next record's offset, or None if no well-formed record starts at ``offset``."""
        if self.compressed:
            content, end = self._inflate(offset)
            return end if content and _plain(content).successor(0) else None
        size = INITIAL_READ_BYTES
        while header := HEADER_PATTERN.match(data := self._read(offset, size)):
            if data.startswith(b"\r\n", header.end()) and (
                length := CONTENT_LENGTH_PATTERN.search(data, 0, header.end())
            ):
                end = offset + header.end() + 2 + int(length[1])
                return (
                    end + len(BLANK_LINE)
                    if self._read(end, len(BLANK_LINE)) == BLANK_LINE
                    else None
                )
            if len(data) < size or not PARTIAL_LINE_PATTERN.fullmatch(
                data, header.end()
            ):
                break
            size *= 4
        return None

    def records(self, offset: int, next_offset: int) -> list[WarcRecord | None]:
        """Parse the record at a verified boundary. A gzip member may hold several; None marks corrupt trailing data."""
        if not self.compressed:
            return [_parse_record(self._read(offset, next_offset - offset))]
        member = _plain(self._inflate(offset)[0])
        records = []
        start = 0
        while stop := member.successor(start):
            records = records + member.records(start, stop)
            start = stop
        return records if start == member.size else [*records, None]

    def _read(self, offset: int, size: int) -> bytes:
        start = offset - self._buffered_at
        size = min(size, self.size - offset)
        if size <= 0:
            return b""
        if 0 <= start <= len(self._buffered) - size:
            return self._buffered[start : start + size]
        return self.file.read_at(size, offset)

    def _inflate(self, offset: int) -> tuple[bytes, int]:
        """Decompress the gzip member at ``offset``. Return its content (empty if invalid) and end offset."""
        decompressor = zlib.decompressobj(GZIP_WBITS)
        chunks = []
        size = INITIAL_READ_BYTES
        try:
            while not decompressor.eof and (data := self._read(offset, size)):
                chunks.append(decompressor.decompress(data))
                offset, size = offset + len(data), 2 * size
        except zlib.error:
            return b"", offset
        return b"".join(chunks) if decompressor.eof else b"", offset - len(
            decompressor.unused_data
        )


def _plain(content: bytes) -> WarcArchive:
    return WarcArchive(pa.BufferReader(content), compressed=False)


def _parse_record(record: bytes) -> WarcRecord:
    header, _, block = record[: -len(BLANK_LINE)].partition(BLANK_LINE)
    fields = _parse_header_fields(header)
    if not fields.get("content-type", "").startswith("application/http"):
        return WarcRecord(fields, {}, block)
    http_header, _, payload = block.partition(BLANK_LINE)
    return WarcRecord(fields, _parse_header_fields(http_header), payload)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
