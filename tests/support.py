"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import io
import math
import zipfile
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cotista.operators.columns import empty_table
from cotista.plans.tables import Tables
from cotista.schemas import RAW, SCHEMAS
from cotista.sources.raw import raw_path

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}

PRODUCT = {
    "fund_key": "RF",
    "fund_name": "Fixed",
    "fund_type": "Renda Fixa",
    "risk_bucket": "Baixo",
}
CUSTOMER = {
    "customer_id": 1,
    "investor_profile": "Moderado",
    "city": "Recife",
    "state": "PE",
}


def create_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the table's declared schema. Omitted columns are null."""
    return spark.createDataFrame(_to_arrow_table(spark, table, rows))


def write_raw_tables(spark: SparkSession, directory: Path, **tables: list[dict]) -> str:
    """Write all raw tables to a directory and return its path. Omitted tables are empty."""
    for name in RAW:
        write_parquet(
            spark, Path(raw_path(str(directory), name)), name, tables.get(name, [])
        )
    return str(directory)


def write_parquet(
    spark: SparkSession, path: Path, table: str, rows: list[dict]
) -> None:
    """Write rows of a raw table to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(spark, table, rows), path)


def write_files(directory: Path, files: dict[str, bytes]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content)
    return str(directory)


def build_tables(spark: SparkSession, **tables: list[dict]) -> Tables:
    """Build the warehouse tables from the given rows. Omitted raw tables are empty."""
    input_dfs = {
        name: create_df(spark, name, tables.get(name, [])) for name in {*RAW, *tables}
    }
    return Tables(spark, given=input_dfs)


def make_transaction(
    txn_id: int, day: str = "2024-01-10", amount: str = "10", **overrides
) -> dict:
    """Build a raw transaction row, by default a subscription by customer 1 to product ``RF``."""
    return {
        "transaction_id": txn_id,
        "account_id": 1,
        "customer_id": 1,
        "fund_key": "RF",
        "transaction_date": day,
        "transaction_type": "Aplicacao",
        "amount": amount,
        "export_date": date(2024, 6, 1),
        **overrides,
    }


def report(
    seq: int, day: str, price: str | None = "1", fund: str | None = "A", **overrides
) -> dict:
    """Build a raw daily report row. The source month defaults to January 2024."""
    return {
        "report_seq": seq,
        "source_month": date(2024, 1, 1),
        "cnpj_fundo": fund,
        "dt_comptc": day,
        "vl_quota": price,
        **overrides,
    }


def make_registry_rows(*funds: str) -> list[dict]:
    """Build one raw registry row per fund, each with a valid name and the same fund class."""
    return [
        {
            "registry_seq": seq,
            "cnpj_fundo": fund,
            "denom_social": f"Fund {fund}",
            "classe": "X",
        }
        for seq, fund in enumerate(funds)
    ]


def build_zip(members: dict[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_nulls_first_key)


def run_duckdb(sql: str, raw_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the raw tables in DuckDB and return the (column, Spark type) pairs and the rows."""
    with duckdb.connect() as conn:
        for name in RAW:
            path = Path(raw_path(raw_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
        result = conn.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types, strict=True)), result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, raw_dir: str) -> None:
    expected_dtypes, expected_rows = run_duckdb(sql, raw_dir)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.collect(), expected_rows)


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows are equal, ignoring order and comparing doubles with a tolerance."""
    assert len(actual) == len(expected)
    for got, wanted in zip(_sort_rows(actual), _sort_rows(expected), strict=True):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_arrow_table(spark: SparkSession, table: str, rows: list[dict]) -> pa.Table:
    table_schema = SCHEMAS[table]
    unknown_columns = {
        name for row in rows for name in row
    } - table_schema.columns.keys()
    assert not unknown_columns, f"{table} has no columns {unknown_columns}"
    return pa.Table.from_pylist(
        rows, to_arrow_schema(empty_table(spark, table_schema).schema)
    )


def _sort_rows(rows: list) -> list[tuple]:
    """Sort rows by non-float columns first, so floating-point error doesn't decide the order."""
    rows = [tuple(row) for row in rows]
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }
    sort_indices = (
        sorted(range(len(rows[0])), key=float_indices.__contains__) if rows else []
    )
    return sorted(
        rows, key=lambda row: _nulls_first_key([row[i] for i in sort_indices])
    )


def _nulls_first_key(row) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
