"""Deduplicate by key, keeping one complete row chosen by a sort order.

These use aggregations rather than windows, so partial aggregation reduces each key to one row per
task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``, including any nulls."""
    return _deduplicate(df, keys, order_by, F.min_by)


def keep_latest_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``, including any nulls."""
    return _deduplicate(df, keys, order_by, F.max_by)


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_columns), F.struct(*order_by)).alias("_picked")
    )
    return deduplicated.select(*keys, "_picked.*").select(*df.columns)
