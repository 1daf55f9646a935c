"""A JDBC warehouse for databases with transactional DDL, such as PostgreSQL, SQLite or Derby.

The JDBC driver jar must be on the classpath of the Spark driver and all executors.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_STAGING_PREFIX = "staging_"
_ROWS_PER_ROUND_TRIP = "10000"
# Candidate partition columns for parallel reads. The first one present in the table is used.
_RANGE_COLUMNS = ("transaction_id", "customer_id", "month_start")


class JdbcWarehouse:
    """Loads staging tables and swaps them in atomically, as executors can't share a transaction."""

    def __init__(self, spark: SparkSession, url: str, connections: int = 8):
        self._spark = spark
        self._url = url
        self._connections = 1 if url.startswith("jdbc:sqlite:") else connections

    def load(self, tables: Mapping[str, DataFrame]) -> None:
        invalid_names = [name for name in tables if not name.isidentifier()]
        if invalid_names:
            raise ValueError(f"Invalid table names: {invalid_names}")
        load_id = uuid.uuid4().hex[:12]
        staging_tables = {name: f"{_STAGING_PREFIX}{load_id}_{name}" for name in tables}
        try:
            for name, staging in staging_tables.items():
                self._fill(staging, tables[name])
            rename_sql = [
                self._rename(staging, name) for name, staging in staging_tables.items()
            ]
            self._execute(self._drops(list(staging_tables)) + rename_sql)
        except Exception:
            self._execute(self._drops(list(staging_tables.values())))
            raise

    def tables(self) -> Mapping[str, DataFrame]:
        names = [name for name in sorted(self._table_names()) if name.isidentifier()]
        loaded_names = [name for name in names if not name.startswith(_STAGING_PREFIX)]
        return _LazyTables(loaded_names, self._read)

    def _fill(self, table: str, df: DataFrame) -> None:
        writer = df.write.options(
            numPartitions=self._connections, batchsize=_ROWS_PER_ROUND_TRIP
        )
        writer.jdbc(self._url, table)
        # Check the row count: a task lost just after committing is retried and inserts duplicates.
        actual = int(self._value(f"SELECT COUNT(*) FROM {table}"))
        expected = df.count()
        if actual != expected:
            raise RuntimeError(f"{table} holds {actual} rows instead of {expected}")

    def _read(self, table: str) -> DataFrame:
        reader = self._spark.read.option("fetchsize", _ROWS_PER_ROUND_TRIP)
        unpartitioned_df = reader.jdbc(self._url, table)
        column = next(
            (name for name in _RANGE_COLUMNS if name in unpartitioned_df.columns), None
        )
        if (
            column is None
            and "fund_cnpj" in unpartitioned_df.columns
            and self._connections > 1
        ):
            return reader.jdbc(
                self._url, table, predicates=_check_digit_predicates(self._connections)
            )
        lower_bound = column and self._value(f'SELECT MIN("{column}") FROM {table}')
        if lower_bound is None or self._connections == 1:
            return unpartitioned_df
        return reader.options(
            partitionColumn=column,
            lowerBound=lower_bound,
            upperBound=self._value(f'SELECT MAX("{column}") FROM {table}'),
            numPartitions=self._connections,
        ).jdbc(self._url, table)

    def _drops(self, tables: list[str]) -> list[str]:
        existing_tables = self._table_names()
        return [
            f"DROP TABLE {table}"
            for table in tables
            if table.lower() in existing_tables
        ]

    def _rename(self, old_name: str, new_name: str) -> str:
        if self._url.startswith("jdbc:derby:"):
            return f"RENAME TABLE {old_name} TO {new_name}"
        return f"ALTER TABLE {old_name} RENAME TO {new_name}"

    def _table_names(self) -> set[str]:
        names = set()
        with self._connect() as connection:
            result_set = connection.getMetaData().getTables(
                None, connection.getSchema(), "%", None
            )
            while result_set.next():
                if result_set.getString("TABLE_TYPE") == "TABLE":
                    names.add(result_set.getString("TABLE_NAME").lower())
        return names

    def _value(self, query: str) -> str | None:
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            result_set = statement.executeQuery(query)
            result_set.next()
            return result_set.getString(1)

    def _execute(self, statements: list[str]) -> None:
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            for sql in statements:
                statement.executeUpdate(sql)
            connection.commit()

    @contextmanager
    def _connect(self) -> Iterator[JavaObject]:
        """Yield a connection whose transaction is rolled back unless the caller commits it."""
        connection = self._spark._jvm.java.sql.DriverManager.getConnection(self._url)
        with closing(connection):
            connection.setAutoCommit(False)
            try:
                yield connection
            finally:
                connection.rollback()


def _check_digit_predicates(num_partitions: int) -> list[str]:
    """Build predicates that partition funds evenly by CNPJ check digit; the last is a catch-all."""
    buckets = [range(i, 10, num_partitions) for i in range(1, min(num_partitions, 10))]
    predicates = [
        " OR ".join(f"\"fund_cnpj\" LIKE '%{d}'" for d in digits) for digits in buckets
    ]
    return [*predicates, f"\"fund_cnpj\" IS NULL OR NOT ({' OR '.join(predicates)})"]


class _LazyTables(Mapping[str, DataFrame]):
    """A mapping that opens tables lazily, since opening one queries the database."""

    def __init__(self, names: list[str], read_table: Callable[[str], DataFrame]):
        self._names = names
        self._read = read_table

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        return self._read(name)

    def __contains__(self, name: object) -> bool:
        return name in self._names

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)
