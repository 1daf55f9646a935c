"""List and fetch the files in a landing folder on the executors.

Listing and fetching are separate steps, so a job can anti-join against already ingested files
before reading any content. Spark's ``binaryFile`` source would read every file before that join,
and it skips empty files and paths with a component that starts with ``.`` or ``_``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from cotista.runtime import get_core_count, register_pickle_by_value
from cotista.storage.folder import Folder

register_pickle_by_value(__name__)

_LISTING_SCHEMA = "file_path string, size_bytes bigint"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively, returning ``file_path`` (relative to ``folder``) and ``size_bytes``.

    No file is excluded by name, so write files elsewhere and move them in once complete.
    """
    uri = to_arrow_uri(spark, folder)
    root_df = spark.range(1, numPartitions=1).selectExpr(
        "'' file_path", "bigint(NULL) size_bytes"
    )
    top_level_df = root_df.mapInArrow(
        partial(_expand_folders, uri, False), _LISTING_SCHEMA
    )
    return repartition_files(top_level_df).mapInArrow(
        partial(_expand_folders, uri, True), _LISTING_SCHEMA
    )


def fetch_files(listing_df: DataFrame, folder: str) -> DataFrame:
    """Return the ``file_path`` and ``content`` of each listed file."""
    fetch = partial(_fetch_contents, to_arrow_uri(listing_df.sparkSession, folder))
    paths_df = repartition_files(listing_df.select("file_path"))
    return paths_df.mapInArrow(fetch, "file_path string, content binary")


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_path`` and ``content`` of every file in the folder."""
    return fetch_files(list_files(spark, folder), folder)


def to_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Resolve ``folder`` as Spark would and convert it to an Arrow file system URI."""
    return re.sub(r"^s3a:", "s3:", Folder(spark, folder).uri)


def repartition_files(df: DataFrame) -> DataFrame:
    """Repartition files across all cores, since Spark's size estimates understate the work."""
    return df.repartition(get_core_count(df.sparkSession), "file_path")


def _expand_folders(
    uri: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder row (null ``size_bytes``) with its entries; file rows pass through."""
    filesystem, root = fs.FileSystem.from_uri(uri)
    for batch in batches:
        yield batch.drop_null()
        for folder in batch.filter(batch["size_bytes"].is_null())[
            "file_path"
        ].to_pylist():
            selector = fs.FileSelector(
                f"{root}/{folder}".rstrip("/"), recursive=recursive
            )
            entries = [
                {
                    "file_path": entry.path[len(root) :].lstrip("/"),
                    "size_bytes": entry.size,
                }
                for entry in filesystem.get_file_info(selector)
                if entry.is_file or not recursive
            ]
            yield pa.RecordBatch.from_pylist(entries, schema=batch.schema)


def _fetch_contents(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    for batch in batches:
        for path in batch["file_path"].to_pylist():
            with filesystem.open_input_file(f"{root}/{path}") as stream:
                yield pa.record_batch({"file_path": [path], "content": [stream.read()]})
