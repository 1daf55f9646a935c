"""A versioned, file-based table store with atomic multi-table commits.

Spark's ``overwrite`` deletes a table before writing it and covers one table at a time, so a job
that fails midway leaves data missing. Here Spark always writes to a new folder, and a numbered
commit file then lists the folders that make up each table::

    _commits/00000002.json
    fact_transactions/<write id>/part-....parquet
    fund_days/<write id>/part=202401/part-....parquet

Readers use the latest commit, so they never see uncommitted data, and earlier versions stay
readable. Nothing is ever deleted; :meth:`TableStore.unused_folders` lists what can be expired.
A store assumes a single writer at a time.
"""

from __future__ import annotations

import copy
import json
import re
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cotista.runtime import run_concurrently
from cotista.storage.folder import Folder

_FORMAT_OPTIONS = {
    "parquet": {},
    # RFC 4180, with every value quoted and no whitespace trimmed. Multiline CSV files aren't
    # splittable on read, so the number of records per file is capped instead.
    "csv": {
        "header": True,
        "encoding": "UTF-8",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "quoteAll": True,
        "lineSep": "\n",
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "mode": "FAILFAST",
        "maxRecordsPerFile": 1_000_000,
    },
}
FILE_FORMATS = tuple(_FORMAT_OPTIONS)

_PARTITION_COLUMN = "part"
_UNPARTITIONED = "all"
_WRITE_ID = re.compile("[0-9a-f]{32}")


class ConcurrentCommitError(RuntimeError):
    """Another writer committed to the store during a transaction."""


def row_source_folder() -> Column:
    """Return the source folder of each row of a partitioned table, as ``<write id>/part=...``."""
    return F.substring_index(F.substring_index("_metadata.file_path", "/", -3), "/", 2)


@dataclass
class StoredTable:
    """A table's metadata in a commit: its file format, schema and folders per partition."""

    file_format: str
    schema: dict
    folders: dict[str, list[str]]

    def read(
        self, spark: SparkSession, partitions: Iterable[int] | None = None
    ) -> DataFrame:
        selected_parts = self.folders if partitions is None else map(str, partitions)
        folders = [
            folder for part in selected_parts for folder in self.folders.get(part, [])
        ]
        schema = StructType.fromJson(self.schema)
        if not folders:
            return spark.createDataFrame([], schema).limit(0)
        reader = spark.read.schema(schema).options(**_FORMAT_OPTIONS[self.file_format])
        return reader.load(folders, format=self.file_format)

    def of_writes(self, source_folders: Collection[str]) -> StoredTable:
        """Restrict the table to the given folders, as returned by :func:`row_source_folder`."""
        folders = {
            part: [
                path
                for path in paths
                if "/".join(path.split("/")[-2:]) in source_folders
            ]
            for part, paths in self.folders.items()
        }
        return StoredTable(self.file_format, self.schema, folders)

    def with_paths(self, convert: Callable[[str], str]) -> StoredTable:
        folders = {
            part: [convert(path) for path in paths]
            for part, paths in self.folders.items()
        }
        return StoredTable(self.file_format, self.schema, folders)


class Snapshot(Mapping[str, DataFrame]):
    """The tables of one version, keyed by name, with the commit's metadata in ``notes``."""

    def __init__(
        self,
        spark: SparkSession,
        version: int,
        tables: dict[str, StoredTable],
        notes: dict,
    ):
        self.spark = spark
        self.version = version
        self.stored = tables
        self.notes = notes

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def __contains__(self, name: object) -> bool:
        return name in self.stored

    def __iter__(self) -> Iterator[str]:
        return iter(self.stored)

    def __len__(self) -> int:
        return len(self.stored)

    def read(self, name: str, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read a table with its stored schema, optionally limited to the given partitions."""
        return self.stored[name].read(self.spark, partitions)

    def partitions(self, name: str) -> list[int]:
        """Return the non-empty partitions of a table."""
        return sorted(
            int(part) for part in self.stored[name].folders if part != _UNPARTITIONED
        )

    def only(self, names: Collection[str]) -> Snapshot:
        """Return this snapshot restricted to the tables in ``names``, ignoring missing ones."""
        selected = {name: self.stored[name] for name in names if name in self.stored}
        return Snapshot(self.spark, self.version, selected, self.notes)


class Transaction(Snapshot):
    """The next, uncommitted version of a store, with read-your-writes semantics."""

    def __init__(self, base: Snapshot, folder: Folder):
        super().__init__(
            base.spark, base.version + 1, copy.deepcopy(base.stored), dict(base.notes)
        )
        self._folder = folder

    def replace(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition: Column | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return it, read back from storage.

        There is no shuffle, so ``partition`` should be a low-cardinality integer, such as a year.
        """
        self.stored[name] = self._write(name, df, file_format, partition)
        return self.read(name)

    def append(
        self,
        name: str,
        df: DataFrame,
        partition: Column | None = None,
        replacing: Iterable[int] = (),
    ) -> DataFrame:
        """Append rows to a table and return only the new rows, read back from storage.

        ``partition`` must be a non-null integer of bounded cardinality, such as a month. Existing
        rows in the partitions listed in ``replacing`` are removed from the table.
        """
        appended = self._write(name, df, "parquet", partition, rebalance=True)
        table = self.stored.setdefault(
            name, StoredTable("parquet", appended.schema, {})
        )
        if (table.file_format, table.schema) != (appended.file_format, appended.schema):
            raise ValueError(
                f"The new rows of {name} don't have the stored format and columns"
            )
        for part in replacing:
            table.folders.pop(str(part), None)
        for part, folders in appended.folders.items():
            table.folders.setdefault(part, []).extend(folders)
        return appended.read(self.spark)

    def filter_writes(
        self,
        name: str,
        source_folders: Collection[str],
        filter_fn: Callable[[DataFrame], DataFrame],
        partition: Column,
        rebalance: bool,
    ) -> None:
        """Rewrite the given folders of a partitioned table with the rows ``filter_fn`` returns.

        ``rebalance`` regroups rows by partition, which is needed only if ``filter_fn`` shuffles.
        """
        table = self.stored[name]
        old = table.of_writes(source_folders)
        new = self._write(
            name, filter_fn(old.read(self.spark)), "parquet", partition, rebalance
        )
        for part, replaced in old.folders.items():
            unchanged = [
                folder for folder in table.folders.pop(part) if folder not in replaced
            ]
            if folders := unchanged + new.folders.get(part, []):
                table.folders[part] = folders

    def drop(self, name: str) -> None:
        """Drop a table from this version if it exists. Earlier versions are unaffected."""
        self.stored.pop(name, None)

    def adopt(self, other: Snapshot) -> None:
        """Shallow-clone another store's tables. This is safe because data files are immutable."""
        self.stored.update(copy.deepcopy(other.stored))

    def _write(
        self,
        name: str,
        df: DataFrame,
        file_format: str,
        partition: Column | None,
        rebalance: bool = False,
    ) -> StoredTable:
        if not name.isidentifier() or name.startswith("_"):
            raise ValueError(f"{name!r} isn't a valid table name")
        relative_path = f"{name}/{uuid.uuid4().hex}"
        target = f"{self._folder.path}/{relative_path}"
        options = _FORMAT_OPTIONS[file_format]
        if partition is None:
            df.write.options(**options).save(target, format=file_format)
            folders = {_UNPARTITIONED: [target]}
        else:
            output_df = df.withColumn(_PARTITION_COLUMN, partition)
            if rebalance:
                # Coalesce each small partition into one file and split large ones across tasks.
                output_df = output_df.hint("rebalance", F.col(_PARTITION_COLUMN))
            output_df.write.save(
                target, format=file_format, partitionBy=_PARTITION_COLUMN, **options
            )
            partition_dirs = self._folder.subfolders(relative_path)
            folders = {
                child.partition("=")[2]: [f"{target}/{child}"]
                for child in partition_dirs
            }
        stored_schema = StructType()
        for column in df.schema.toNullable():
            stored_schema.add(column.name, column.dataType)
        return StoredTable(file_format, stored_schema.jsonValue(), folders)


class TableStore:
    """A folder of tables with numbered versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return all tables as of ``version`` (default: the latest commit). Version 0 is empty."""
        if version is None:
            version = self.latest_version()
        if version == 0:
            return Snapshot(self.spark, 0, {}, {})
        if not self._folder.exists(_commit_file_path(version)):
            raise KeyError(f"{self.path} has no version {version}")
        commit = json.loads(self._folder.read_text(_commit_file_path(version)))
        tables = {
            name: StoredTable(**table).with_paths(self._folder.resolve)
            for name, table in commit["tables"].items()
        }
        return Snapshot(self.spark, version, tables, commit["notes"])

    def read(self, name: str, version: int | None = None) -> DataFrame:
        return self.snapshot(version).read(name)

    def latest_version(self) -> int:
        """Return the latest committed version.

        Versions are contiguous, so a binary search finds it without listing every commit file.
        """
        low, high = 0, 1
        while self._folder.exists(_commit_file_path(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._folder.exists(_commit_file_path(mid)):
                low = mid
            else:
                high = mid
        return low

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Stage writes and commit them as one version if the block exits without an error."""
        base = self.snapshot()
        txn = Transaction(base, self._folder)
        yield txn
        if (txn.stored, txn.notes) == (base.stored, base.notes):
            return
        # Paths are saved relative to the store, so that a lake can be moved or copied.
        tables = {
            name: asdict(table.with_paths(self._folder.shorten))
            for name, table in txn.stored.items()
        }
        commit = json.dumps({"tables": tables, "notes": txn.notes})
        try:
            self._folder.create_text(_commit_file_path(txn.version), commit)
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.path} changed while being written"
            ) from error

    def publish(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> Snapshot:
        """Overwrite only the given tables in a single commit and return a snapshot of them."""
        with self.transaction() as txn:
            run_concurrently(
                self.spark,
                lambda name: txn.replace(name, tables[name], file_format),
                tables,
            )
        return txn.only(tables)

    def recent(self, num_versions: int) -> list[Snapshot]:
        """Return snapshots of the latest ``num_versions`` versions, oldest first."""
        if num_versions < 1:
            raise ValueError("At least the latest version must be kept")
        latest = self.latest_version()
        return [
            self.snapshot(i + 1) for i in range(max(latest - num_versions, 0), latest)
        ]

    def unused_folders(
        self, keep_versions: int = 1, also_keep: Iterable[Snapshot] = ()
    ) -> list[str]:
        """List write folders that no retained version references, for a retention job to expire.

        ``also_keep`` protects snapshots of other stores that adopted tables from this one. Call
        this only while no job is writing, since an in-progress write looks like an orphaned one.
        """
        referenced_folders = {
            folder if part == _UNPARTITIONED else folder.rpartition("/")[0]
            for snapshot in [*self.recent(keep_versions), *also_keep]
            for table in snapshot.stored.values()
            for part, folders in table.folders.items()
            for folder in folders
        }
        write_folders = {
            f"{self.path}/{name}/{write_id}"
            for name in self._folder.subfolders(".")
            for write_id in self._folder.subfolders(name)
            if _WRITE_ID.fullmatch(write_id)
        }
        return sorted(write_folders - referenced_folders)


def _commit_file_path(version: int) -> str:
    return f"_commits/{version:08d}.json"
