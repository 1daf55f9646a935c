"""Read raw tables, each stored as a Parquet file or folder named after the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cotista.schemas import RAW


def raw_path(raw_dir: str, name: str) -> str:
    return f"{raw_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(RAW[name].ddl).parquet(raw_path(raw_dir, name))
