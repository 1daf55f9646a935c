"""List and read the members of a ZIP file using only range reads.

Record layouts follow the public ZIP specification (APPNOTE 6.3, section 4.3).
"""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordLayout(NamedTuple):
    """A ZIP record type: its signature and the ``struct`` format of the fields to read."""

    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.fields)

    def unpack(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ValueError("Damaged ZIP structure")
        return struct.unpack_from(self.fields, data, offset)


_EOCD = _RecordLayout(
    b"PK\x05\x06", "<12x2LH"
)  # directory size and offset, comment length
_ZIP64_EOCD_LOCATOR = _RecordLayout(
    b"PK\x06\x07", "<8xQ4x"
)  # offset of the ZIP64 EOCD record
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<40x2Q")  # directory size and offset
_DIRECTORY_ENTRY = _RecordLayout(
    b"PK\x01\x02", "<8x2H8x2L3H8xL"
)  # flags, method, 2 sizes, 3 lengths, offset
_LOCAL_HEADER = _RecordLayout(
    b"PK\x03\x04", "<26x2H"
)  # lengths of the name and the extra field

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_FIELD_ID = 1
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
_READ_BYTES = 1 << 20


class Member(NamedTuple):
    """A central directory entry."""

    name: str
    method: int
    header_offset: int
    packed_size: int


def members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the central directory's entries; raise ``ValueError`` if it is missing or corrupt."""
    size, offset = _locate_central_directory(file)
    directory, pos = file.read_at(size, offset), 0
    while pos < size:
        flags, method, compressed_size, uncompressed_size, *lengths, header_offset = (
            _DIRECTORY_ENTRY.unpack(directory, pos)
        )
        name_pos = pos + _DIRECTORY_ENTRY.size
        extra_pos = name_pos + lengths[0]
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        extra = directory[extra_pos : extra_pos + lengths[1]]
        _, compressed_size, header_offset = _resolve_zip64_values(
            [uncompressed_size, compressed_size, header_offset], extra
        )
        yield Member(name, method, header_offset, compressed_size)
        pos = name_pos + sum(lengths)


def read_data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the offset of the member's data, which requires reading its local header."""
    header_size = _LOCAL_HEADER.size
    lengths = _LOCAL_HEADER.unpack(file.read_at(header_size, member.header_offset))
    return member.header_offset + header_size + sum(lengths)


def open_range(
    file: pa.NativeFile, offset: int, length: int, method: int = STORED
) -> BinaryIO:
    """Open a stream over a byte range of the file, without reading outside that range."""
    if method not in (STORED, DEFLATED):
        raise ValueError(f"Compression method {method} isn't supported")
    end = offset + length
    chunks = (
        file.read_at(min(_READ_BYTES, end - pos), pos)
        for pos in range(offset, end, _READ_BYTES)
    )
    return io.BufferedReader(
        _ChunkStream(_inflate_chunks(chunks) if method == DEFLATED else chunks)
    )


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    tail_size = min(
        file.size(), _ZIP64_EOCD_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    max_pos = len(tail) - _EOCD.size
    # The signature can also appear in a comment; the real EOCD record's comment ends at EOF.
    pos = tail.rfind(_EOCD.signature, 0, max(0, max_pos + len(_EOCD.signature)))
    while pos >= 0 and _EOCD.unpack(tail, pos)[2] != max_pos - pos:
        pos = tail.rfind(_EOCD.signature, 0, pos)
    if pos < 0:
        raise ValueError("No ZIP directory")
    size, offset, _ = _EOCD.unpack(tail, pos)
    locator_pos = pos - _ZIP64_EOCD_LOCATOR.size
    if locator_pos >= 0 and tail.startswith(_ZIP64_EOCD_LOCATOR.signature, locator_pos):
        (zip64_eocd_offset,) = _ZIP64_EOCD_LOCATOR.unpack(tail, locator_pos)
        size, offset = _ZIP64_EOCD.unpack(
            file.read_at(_ZIP64_EOCD.size, zip64_eocd_offset)
        )
    if offset + size > file.size():
        raise ValueError("The ZIP directory lies beyond the end of the file")
    return size, offset


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field, in order."""
    overflow_count = values.count(_ZIP64_SENTINEL)
    if not overflow_count:
        return values
    while len(extra) >= 4:
        field_id, size = struct.unpack_from("<2H", extra)
        if field_id == _ZIP64_EXTRA_FIELD_ID and 8 * overflow_count <= min(
            size, len(extra) - 4
        ):
            zip64_values = iter(struct.unpack_from(f"<{overflow_count}Q", extra, 4))
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + size :]
    raise ValueError("A ZIP64 field is missing")


def _inflate_chunks(chunks: Iterator[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk, _READ_BYTES)
            chunk = decompressor.unconsumed_tail
    yield decompressor.flush()


class _ChunkStream(io.RawIOBase):
    """A readable stream backed by an iterator of byte chunks."""

    def __init__(self, chunks: Iterator[bytes]):
        self._chunks = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._rest = self._rest or memoryview(next(self._chunks, b""))
        size = min(len(buffer), len(self._rest))
        buffer[:size], self._rest = self._rest[:size], self._rest[size:]
        return size
