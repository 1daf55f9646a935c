"""Executor-side readers for landed files: ZIP archives of CSV members, or plain CSV files.

The input is a DataFrame of ``file_path`` and ``content``. Spark can't read ZIP, so Python
decompresses each member as a stream and splits it on record boundaries. Field parsing and type
casting stay in the JVM (see :mod:`cotista.sources.delimited`).

A path ending in ``.zip`` (case-insensitive) is an archive whose members are its top-level
``*.csv`` entries. Any other file is treated as a single member. An empty, truncated or corrupt
archive is reported as unreadable and never produces partial results.
"""

from __future__ import annotations

import hashlib
import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from cotista.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

ENCODING = "ISO-8859-1"
BLOCK_BYTES = 1 << 20
_BLOCKS_PER_FILE = 64
# A quote that is still open after this many characters is treated as unclosed.
_MAX_RECORD_BYTES = 16 << 20

# Quoting can only begin at the start of a field; embedded quotes are escaped by doubling.
QUOTED_PART_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"?)?+'
_RECORD_PATTERN = re.compile(
    rf"({QUOTED_PART_PATTERN}[^;\n]*+(?:;{QUOTED_PART_PATTERN}[^;\n]*+)*+)\n"
)

# Exceptions raised by the ZIP reader and its codecs for data they can't decompress.
_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    ValueError,
    RuntimeError,
)

MemberReader = Callable[[BinaryIO], Iterator[dict]]


@dataclass(frozen=True)
class UnpackedFiles:
    """The materialized results of a single scan over the input files."""

    members: DataFrame
    """Each member's ``header`` and the number of its first row with an ``unclosed_quote``, if any."""
    blocks: DataFrame
    """Blocks of data ``records``, each with its ``header`` and row offset (``rows_before``)."""
    unreadable: DataFrame
    """The ``file_path`` and ``error`` of each archive that can't be unpacked."""


def unpack(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> UnpackedFiles:
    """Decompress every member once and split it into blocks of records.

    A compressed stream isn't splittable, so a single task must decompress it. Writing its blocks to
    small files parallelizes the far more expensive parsing, even if one archive holds most rows.
    Corruption may only surface at the end of an archive, so its earlier blocks are removed later.

    An unclosed quote only extends to the end of its line, so subsequent rows are still read.
    """
    scanned = _scan_members(
        files,
        partial(_read_blocks_and_summary, block_bytes),
        header=pa.string(),
        unclosed_quote=pa.int64(),
        rows_before=pa.int64(),
        records=pa.list_(pa.string()),
    )
    readable, unreadable = _split_unreadable(materialize(scanned, _BLOCKS_PER_FILE))
    members = readable.where("rows_before IS NULL").drop("rows_before", "records")
    blocks = readable.where("rows_before IS NOT NULL").drop("unclosed_quote")
    return UnpackedFiles(members, blocks, unreadable)


def list_members(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each member's uncompressed ``size_bytes`` and ``sha256``, and the unreadable archives."""
    metadata = _scan_members(
        files, _read_size_and_digest, size_bytes=pa.int64(), sha256=pa.string()
    )
    return _split_unreadable(materialize(metadata))


def read_headers(files: DataFrame) -> DataFrame:
    """Return the first record of each readable member as ``header``."""
    return _split_unreadable(
        materialize(_scan_members(files, _read_first_record, header=pa.string()))
    )[0]


def _split_unreadable(scanned: DataFrame) -> tuple[DataFrame, DataFrame]:
    unreadable = materialize(
        scanned.where("error IS NOT NULL").select("file_path", "error")
    )
    return scanned.drop("error").join(unreadable, "file_path", "left_anti"), unreadable


def _scan_members(
    files: DataFrame, read_member: MemberReader, **columns: pa.DataType
) -> DataFrame:
    """Apply ``read_member`` to every member, adding the file path and member name to each row."""
    metadata_columns = dict.fromkeys(("file_path", "member_name", "error"), pa.string())
    schema = pa.schema(metadata_columns | columns)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(
                batch["file_path"].to_pylist(), batch["content"], strict=True
            ):
                for row in _read_file(path, content.as_py(), read_member):
                    yield pa.RecordBatch.from_pylist(
                        [{"file_path": path, **row}], schema=schema
                    )

    return files.select("file_path", "content").mapInArrow(
        scan_batches, from_arrow_schema(schema)
    )


def _read_file(path: str, content: bytes, read_member: MemberReader) -> Iterator[dict]:
    try:
        for name, open_member in _get_member_openers(path, content).items():
            with open_member() as stream:
                for row in read_member(stream):
                    yield {"member_name": name, **row}
                # Drain the stream, since the checksum is only verified at the end of the member.
                while stream.read(BLOCK_BYTES):
                    pass
    except _READ_ERRORS as error:
        yield {"error": f"{type(error).__name__}: {error}"}


def _get_member_openers(path: str, content: bytes) -> dict[str, Callable[[], BinaryIO]]:
    """Map each member name to a callable that opens the member as a binary stream."""
    if not path.lower().endswith(".zip"):
        return {path.rpartition("/")[2]: partial(io.BytesIO, content)}
    archive = zipfile.ZipFile(io.BytesIO(content))
    names = [
        name for name in archive.namelist() if "/" not in name and name.endswith(".csv")
    ]
    return {name: partial(archive.open, name) for name in names}


def _read_size_and_digest(stream: BinaryIO) -> Iterator[dict]:
    digest, size = hashlib.sha256(), 0
    while chunk := stream.read(BLOCK_BYTES):
        digest.update(chunk)
        size += len(chunk)
    yield {"size_bytes": size, "sha256": digest.hexdigest()}


def _read_first_record(stream: BinaryIO) -> Iterator[dict]:
    blocks = _iter_record_blocks(stream, io.DEFAULT_BUFFER_SIZE)
    yield {"header": next((records[0] for records, _ in blocks if records), None)}


def _read_blocks_and_summary(block_bytes: int, stream: BinaryIO) -> Iterator[dict]:
    header = None
    rows_before = 0
    unclosed_quote_row = None
    for records, has_unclosed_quote in _iter_record_blocks(stream, block_bytes):
        if records and header is None:
            header, *records = records
        if records:
            yield {"header": header, "rows_before": rows_before, "records": records}
            rows_before += len(records)
        if has_unclosed_quote and unclosed_quote_row is None:
            unclosed_quote_row = rows_before
    yield {"header": header, "unclosed_quote": unclosed_quote_row}


def _iter_record_blocks(
    stream: BinaryIO, block_bytes: int
) -> Iterator[tuple[list[str], bool]]:
    """Yield records in blocks of about ``block_bytes``, without line endings or blank lines.

    A line with an unclosed quote is yielded as its own block, with the flag set to ``True``.
    """
    buffer, eof = "", False
    while not eof:
        chunk = stream.read(max(block_bytes, len(buffer)))
        eof = not chunk
        lines, buffer = _split_complete_records(
            buffer + ("\n" if eof else chunk.decode(ENCODING))
        )
        yield _drop_blank_lines(lines), False
        while (eof or len(buffer) > _MAX_RECORD_BYTES) and "\n" in buffer:
            malformed_line, _, buffer = buffer.partition("\n")
            yield _drop_blank_lines([malformed_line]), True
            lines, buffer = _split_complete_records(buffer)
            yield _drop_blank_lines(lines), False


def _split_complete_records(text: str) -> tuple[list[str], str]:
    """Split ``text`` on unquoted newlines and return the complete records and the remainder."""
    if '"' not in text:
        *lines, remainder = text.split("\n")
        return lines, remainder
    lines, start = [], 0
    while record_match := _RECORD_PATTERN.match(text, start):
        lines.append(record_match[1])
        start = record_match.end()
    return lines, text[start:]


def _drop_blank_lines(lines: list[str]) -> list[str]:
    return [record for line in lines if (record := line.removesuffix("\r"))]
