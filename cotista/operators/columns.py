"""DataFrame operators for required columns, schema enforcement, period filters and unions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotista.functions.dates import in_period
from cotista.schemas import TableSchema
from cotista.settings import Period


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""

    def __init__(self, columns: list[str]):
        super().__init__(f"Missing columns: {', '.join(columns)}")
        self.columns = columns


def select_required(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns``, or raise a :class:`MissingColumnsError` listing all missing ones."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise MissingColumnsError(missing)
    return df.select(*columns)


def conform_to_schema(
    df: DataFrame, schema: TableSchema, *, pad: bool = False
) -> DataFrame:
    """Select exactly the schema's columns, in schema order and cast to their declared types.

    Missing columns raise :class:`MissingColumnsError`, or are filled with nulls if ``pad`` is set.
    """
    existing = set(df.columns)
    missing = [name for name in schema.columns if name not in existing]
    if missing and not pad:
        raise MissingColumnsError(missing)
    exprs = {
        name: "NULL" if name in missing else f"`{name}`" for name in schema.columns
    }
    return df.selectExpr(
        *(
            f"CAST({exprs[name]} AS {dtype}) AS `{name}`"
            for name, dtype in schema.columns.items()
        )
    )


def empty_table(spark: SparkSession, schema: TableSchema) -> DataFrame:
    """Create an empty DataFrame with the given schema, which the optimizer prunes from any plan."""
    return conform_to_schema(spark.range(0).select(), schema, pad=True).limit(0)


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column like ``withColumn``, but block predicate pushdown on it.

    Spark inlines a column's expression into every filter that it pushes below the projection, so
    a date would be parsed again for each predicate. Filters on a generator's output can't be pushed
    below the generator, while filters on other columns still reach the scan.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def filter_period(df: DataFrame, period: Period | None) -> DataFrame:
    """Keep rows whose ``month_start`` is in the period; a no-op without a period or that column."""
    if period is None or "month_start" not in df.columns:
        return df
    return df.filter(in_period(F.col("month_start"), period))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
