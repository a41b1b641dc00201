"""Build ZIP entries from independently compressed chunks, so that multiple tasks can write one worksheet."""

from __future__ import annotations

import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import accumulate
from typing import NamedTuple

from spotledger.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

# The CRC-32 polynomial and the polynomial x^8, in the reflected bit order used by ZIP.
_POLYNOMIAL, _ONE_BYTE = 0xEDB88320, 1 << 23


class Extent(NamedTuple):
    """The CRC-32 checksum, uncompressed size and compressed size of a chunk."""

    crc: int
    size: int
    packed_size: int


class CompressedText(NamedTuple):
    """Uncompressed text paired with its compressed bytes."""

    text: bytes
    data: bytes


def packed(text: bytes, last: bool = True) -> CompressedText:
    """Compress ``text`` once for reuse across archives."""
    return CompressedText(text, deflate(text, last))


def deflate(text: bytes, last: bool = False) -> bytes:
    """Compress to raw DEFLATE, leaving the stream open for more chunks unless ``last`` is set."""
    compressor = zlib.compressobj(1, wbits=-zlib.MAX_WBITS)
    return compressor.compress(text) + compressor.flush(
        zlib.Z_FINISH if last else zlib.Z_SYNC_FLUSH
    )


def combine_extents(extents: Iterable[Extent]) -> Extent:
    """Return the combined checksum and sizes of consecutive chunks."""
    crc = size = compressed_size = 0
    for extent in extents:
        for bit in range(extent.size.bit_length() if crc else 0):
            crc = (
                _gf2_multiply(crc, _CRC_SHIFT_FACTORS[bit])
                if extent.size >> bit & 1
                else crc
            )
        crc = crc ^ extent.crc
        size = size + extent.size
        compressed_size = compressed_size + extent.packed_size
    return Extent(crc, size, compressed_size)


@contextmanager
def framed_entry(
    archive: zipfile.ZipFile,
    name: str,
    head: CompressedText,
    body: Extent,
    tail: CompressedText,
) -> Iterator[None]:
    """Write an entry's head and tail. The ``with`` block writes the body to ``archive.fp`` or reserves space for it."""
    crc, size, compressed_size = combine_extents(
        [Extent(zlib.crc32(head.text), len(head.text), len(head.data)), body]
    )
    entry = zipfile.ZipInfo(name)
    entry.compress_type, entry.header_offset = zipfile.ZIP_DEFLATED, archive.fp.tell()
    entry.CRC = zlib.crc32(tail.text, crc)
    entry.file_size, entry.compress_size = size + len(tail.text), compressed_size + len(
        tail.data
    )
    archive.fp.write(entry.FileHeader() + head.data)
    yield
    archive.fp.write(tail.data)
    archive.filelist.append(entry)
    archive.start_dir = archive.fp.tell()


def write_entry(archive: zipfile.ZipFile, name: str, content: CompressedText) -> None:
    """Write a precompressed ZIP entry."""
    with framed_entry(
        archive, name, CompressedText(b"", b""), Extent(0, 0, 0), content
    ):
        pass


def _gf2_multiply(a: int, b: int) -> int:
    product = 0
    for bit in range(31, -1, -1):
        product ^= b if a >> bit & 1 else 0
        b = b >> 1 ^ (_POLYNOMIAL if b & 1 else 0)
    return product


# GF(2) multipliers that shift a CRC by 1, 2, 4, ... bytes.
_CRC_SHIFT_FACTORS = list(
    accumulate(
        range(63), lambda factor, _: _gf2_multiply(factor, factor), initial=_ONE_BYTE
    )
)
