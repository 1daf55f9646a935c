"""Top-k and row numbering. Callers must end each sort order with a unique key to break ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotista.operators.skew import sorted_slices
from cotista.runtime import materialize


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, with a 1-based ``position`` column prepended.

    Each task keeps only its local top ``k`` rows, and the window runs only on the final ``k``.
    """
    if k <= 0:
        raise ValueError(f"The number of rows to keep must be positive, not {k}")
    position = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(k).select(position.alias("position"), "*")


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Prepend a global 1-based row number, sorted by ``order_by``.

    ``row_number`` would sort the whole table in one task. Instead, each range partition is sorted
    by its own task and offset by the preceding row count, which needs one count per partition.
    Spark runs the last stage of ``df`` twice to sample the range boundaries, so materialize ``df``
    first if that stage is expensive.
    """
    slices = sorted_slices(df, order_by)
    slice_stats = slices.groupBy("_slice").agg(F.min("_row"), F.count("*")).collect()
    offsets = [0] * (1 + max((stats[0] for stats in slice_stats), default=0))
    next_position = 1
    for slice_id, first_row_id, row_count in sorted(slice_stats):
        offsets[slice_id] = next_position - first_row_id
        next_position += row_count
    position = F.col("_row") + F.lit(offsets)[F.col("_slice")]
    return slices.select(position.alias(output_col), *df.columns)


def number_rows_within(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Prepend each row's 1-based ``position`` within its group. Scales to groups of any size."""
    numbered = number_rows(df, [group_col, *order_by])
    group_starts = materialize(
        numbered.groupBy(F.col(group_col).alias("_group")).agg(
            F.min("position").alias("_start")
        )
    )
    return numbered.join(
        group_starts, F.col(group_col).eqNullSafe(F.col("_group"))
    ).select((F.col("position") - F.col("_start") + 1).alias("position"), *df.columns)
