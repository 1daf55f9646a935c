"""Read and write ZIP-packaged web archives, with WARC members and CDXJ indexes in the WACZ layout.

Reading has two steps. :func:`locate_records` parses each package's central directory and indexes
into a DataFrame of byte ranges, which can be filtered or joined. :func:`read_records` then fetches
only those ranges, in parallel even within one large package. Packages are never extracted.
"""

from __future__ import annotations

import gzip
import posixpath
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cotista.llm import warc_records, zip_directory
from cotista.llm.warc_records import Page
from cotista.operators.joins import lookup_join
from cotista.runtime import materialize, get_shuffle_partitions
from cotista.sources.landing import to_arrow_uri

_WARC_NAME = "data.warc.gz"
_WARC_SUFFIXES = (".warc", ".warc.gz")
_INDEX_SUFFIXES = (".cdxj", ".cdxj.gz", ".cdx", ".cdx.gz")
_TASK_BYTES = 4 << 20
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 4096

_RANGE_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "member": pa.string(),
        "url": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "declared_bytes": pa.int64(),
        "declared_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_packages(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    date: str = "1970-01-01T00:00:00Z",
    package_bytes: int = 128 << 20,
) -> DataFrame:
    """Write one record per page, and return each new package's ``file_path`` and ``records`` count.

    ``pages_df`` requires ``page_id``, ``url`` and ``html``; other columns are ignored. The payload
    is the untruncated HTML in UTF-8, or empty if it is null. A null URL becomes ``about:blank``.
    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as the response and the others as revisits of it. Rows that tie for that id are all
    responses, and a null id ranks lowest.

    Each task rolls over to a new package after ``package_bytes``; empty input writes no packages.
    Every task attempt uses new file names, so treat the returned DataFrame as the manifest: it
    excludes files orphaned by failed attempts.
    """
    uri = to_arrow_uri(pages_df.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        filesystem.create_dir(root)
        pages = map(Page._make, _rows(batches))
        for first in pages:
            name = f"{uuid.uuid4().hex}.zip"
            with filesystem.open_output_stream(
                f"{root}/{name}", buffer_size=1 << 20
            ) as stream:
                record_count = _write_package(
                    stream, chain([first], pages), date, package_bytes
                )
            yield pa.record_batch({"file_path": [name], "records": [record_count]})

    marked_df = _mark_revisits(pages_df, min_revisit_bytes).select(*Page._fields)
    return materialize(
        marked_df.mapInArrow(write_partition, "file_path string, records long")
    )


def locate_records(packages_df: DataFrame, base_dir: str) -> DataFrame:
    """Return the ``file_path``, ``member``, ``url``, ``offset`` and ``length`` of each record.

    ``packages_df`` lists packages by a ``file_path`` relative to ``base_dir``. Offsets are relative
    to the start of the package. An unindexed WARC member is returned as one range with a null URL.
    A corrupt package, or one whose WARC members use ZIP-level compression, raises an error that
    names the file.
    """
    uri = to_arrow_uri(packages_df.sparkSession, base_dir)

    def locate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (path,) in _rows(batches):
            with _open_package(uri, path) as file:
                yield from _rows_to_batches(
                    ((path, *byte_range) for byte_range in _iter_record_ranges(file)),
                    _RANGE_SCHEMA,
                )

    num_partitions = get_shuffle_partitions(packages_df.sparkSession)
    paths_df = (
        packages_df.select("file_path")
        .dropna()
        .repartition(num_partitions, "file_path")
    )
    return paths_df.distinct().mapInArrow(
        locate_partition, from_arrow_schema(_RANGE_SCHEMA)
    )


def read_records(ranges_df: DataFrame, base_dir: str) -> DataFrame:
    """Read the records, including ``payload``, in the byte ranges from :func:`locate_records`.

    A revisit has an empty payload; ``declared_bytes`` and ``declared_digest`` describe the original
    payload, and ``refers_to`` is the id of the page that contains it.
    """
    uri = to_arrow_uri(ranges_df.sparkSession, base_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, rows in groupby(_rows(batches), itemgetter(0)):
            with _open_package(uri, path) as file:
                ranges = _merge_adjacent_ranges(row[1:] for row in rows)
                streams = (
                    zip_directory.open_range(file, *byte_range) for byte_range in ranges
                )
                records = chain.from_iterable(map(warc_records.parse_records, streams))
                yield from _rows_to_batches(
                    ((path, *record) for record in records), _RECORD_SCHEMA
                )

    offset_bucket = F.expr(f"offset DIV {_TASK_BYTES}")
    locations_df = ranges_df.select("file_path", "offset", "length")
    partitioned_df = locations_df.repartition(
        get_shuffle_partitions(ranges_df.sparkSession), "file_path", offset_bucket
    )
    sorted_df = partitioned_df.sortWithinPartitions("file_path", "offset")
    return sorted_df.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def _mark_revisits(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.length(payload).alias("payload_bytes"),
        F.sha1(payload).alias("payload_digest"),
    )
    by_digest = hashed_df.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy(
        "payload_digest"
    )
    groups_df = by_digest.agg(
        F.max("page_id").alias("response_id"), F.count("*").alias("copies")
    )
    responses_df = materialize(groups_df.where("copies > 1").drop("copies"))
    joined_df = lookup_join(hashed_df, {"payload_digest": responses_df})
    marked_df = joined_df.withColumn("refers_to", F.nullif("response_id", "page_id"))
    return marked_df.withColumn(
        "payload", F.expr("IF(refers_to IS NULL, payload, X'')")
    )


def _write_package(
    stream: pa.NativeFile, pages: Iterator[Page], date: str, max_bytes: int
) -> int:
    """Write a package and return its record count. Each record is gzipped alone for range reads."""
    index, offset = [], 0
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as package:
        with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as member:
            for page in pages:
                record = gzip.compress(
                    warc_records.format_record(page, date), 1, mtime=0
                )
                member.write(record)
                index.append(
                    warc_records.format_index_line(
                        page, date, _WARC_NAME, offset, len(record)
                    )
                )
                offset += len(record)
                if offset >= max_bytes:
                    break
        package.writestr(
            "indexes/index.cdxj", "".join(sorted(index)), zipfile.ZIP_DEFLATED, 1
        )
    return len(index)


def _iter_record_ranges(
    file: pa.NativeFile,
) -> Iterator[tuple[str, str | None, int, int]]:
    members = list(zip_directory.members(file))
    warcs = [
        member for member in members if member.name.lower().endswith(_WARC_SUFFIXES)
    ]
    if compressed_names := [
        warc.name for warc in warcs if warc.method != zip_directory.STORED
    ]:
        raise ValueError(
            f"{compressed_names[0]} isn't stored, so it can't be read by range"
        )
    data_offsets = {warc: zip_directory.read_data_offset(file, warc) for warc in warcs}
    by_name = {
        name: warc
        for warc in warcs
        for name in (posixpath.basename(warc.name), warc.name)
    }
    unindexed = dict.fromkeys(warcs)
    for index in (
        member for member in members if member.name.lower().endswith(_INDEX_SUFFIXES)
    ):
        index_offset = zip_directory.read_data_offset(file, index)
        stream = zip_directory.open_range(
            file, index_offset, index.packed_size, index.method
        )
        for entry in warc_records.parse_index(stream):
            warc, offset, length = (
                by_name[entry["filename"]],
                entry["offset"],
                entry["length"],
            )
            if not 0 <= int(offset) <= warc.packed_size - int(length):
                raise ValueError(f"{index.name} points outside {warc.name}")
            unindexed.pop(warc, None)
            yield warc.name, entry.get("url"), data_offsets[warc] + int(offset), int(
                length
            )
    for warc in unindexed:
        yield warc.name, None, data_offsets[warc], warc.packed_size


def _merge_adjacent_ranges(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge contiguous byte ranges so that they can be fetched in one read."""
    merged: list[list[int]] = []
    for offset, length in ranges:
        if merged and sum(merged[-1]) == offset:
            merged[-1][1] += length
        else:
            merged.append([offset, length])
    return merged


@contextmanager
def _open_package(uri: str, path: str) -> Iterator[pa.NativeFile]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    with filesystem.open_input_file(f"{root}/{path}") as file:
        try:
            yield file
        except (ValueError, KeyError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"Can't read {path}: {error!r}") from error


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from zip(*batch.slice(start, _BATCH_ROWS).to_pydict().values())


def _rows_to_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into batches, limited by row count and by the size of a trailing binary column."""
    for first in rows:
        batch_rows, batch_bytes = [], 0
        for row in chain([first], rows):
            batch_rows.append(row)
            batch_bytes += len(row[-1]) if isinstance(row[-1], bytes) else 0
            if batch_bytes >= _BATCH_BYTES or len(batch_rows) == _BATCH_ROWS:
                break
        yield pa.record_batch(
            [list(column) for column in zip(*batch_rows)], schema=schema
        )
