"""The warehouse that analysts and the dashboard query, backed by a folder or a JDBC database."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cotista.runtime import run_concurrently
from cotista.storage.jdbc import JdbcWarehouse
from cotista.storage.store import Snapshot, StoredTable, TableStore


class Warehouse(Protocol):
    def load(self, tables: Mapping[str, DataFrame]) -> None:
        """Atomically create or replace the given tables, leaving other tables unchanged."""

    def tables(self) -> Mapping[str, DataFrame]:
        """Return all tables as of the last completed load, keyed by name."""


def open_warehouse(
    spark: SparkSession, target: str, database: str | None = None
) -> Warehouse:
    """Open the warehouse at ``target``, which is either a ``jdbc:`` URL or a folder path.

    If ``database`` is given, a folder's tables are also registered under it in the Spark catalog.
    """
    if not target.startswith("jdbc:"):
        return FolderWarehouse(spark, target, database)
    if database:
        raise ValueError(
            "Only a warehouse in a folder can be registered in the catalog"
        )
    return JdbcWarehouse(spark, target)


def query_warehouse(spark: SparkSession, warehouse: Warehouse, sql: str) -> DataFrame:
    """Register each warehouse table as a temp view of the same name and run a Spark SQL query."""
    for name, table in warehouse.tables().items():
        table.createOrReplaceTempView(name)
    return spark.sql(sql)


class FolderWarehouse:
    """A file-based warehouse that needs no server. Each load is a single atomic commit.

    If ``database`` is set, each load also creates one catalog view per table over the committed
    files. Any session that shares the catalog can query the views by name, without this library.
    """

    def __init__(self, spark: SparkSession, path: str, database: str | None = None):
        if database is not None and not database.isidentifier():
            raise ValueError(f"{database!r} isn't a valid database name")
        self._spark = spark
        self._store = TableStore(spark, path)
        self._database = database

    def load(self, tables: Mapping[str, DataFrame]) -> None:
        """Load the tables, referencing already published files where possible to avoid a copy."""
        if isinstance(tables, Snapshot) and (
            not self._database or _is_all_parquet(tables)
        ):
            with self._store.transaction() as txn:
                txn.adopt(tables)
        else:
            self._store.publish(tables)
        if self._database:
            location = self._store.path.replace("\\", "\\\\").replace("'", "\\'")
            self._spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION '{location}'"
            )
            loaded = self.tables().only(tables).stored
            run_concurrently(
                self._spark, lambda name: self._register(name, loaded[name]), loaded
            )

    def tables(self) -> Snapshot:
        return self._store.snapshot()

    def _register(self, name: str, table: StoredTable) -> None:
        schema = StructType.fromJson(table.schema)
        null_columns = ", ".join(
            f"CAST(NULL AS {c.dataType.simpleString()}) AS `{c.name}`" for c in schema
        )
        folders = [
            path.replace("`", "``")
            for paths in table.folders.values()
            for path in paths
        ]
        union_sql = " UNION ALL ".join(
            f"SELECT * FROM parquet.`{folder}`" for folder in folders
        )
        view_sql = union_sql or f"SELECT {null_columns} WHERE false"
        self._spark.sql(f"CREATE OR REPLACE VIEW {self._database}.{name} AS {view_sql}")


def _is_all_parquet(tables: Snapshot) -> bool:
    """Check that every table is Parquet, since views can only query self-describing files."""
    return all(table.file_format == "parquet" for table in tables.stored.values())
