"""Select the public funds and report files for a run.

With a fund limit, funds are selected by their current size and that selection filters the full
history. Rankings over such a universe are therefore subject to survivorship bias.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotista.functions.dates import in_period
from cotista.operators.ranking import top_k
from cotista.runtime import materialize
from cotista.settings import Period


def select_largest_funds(reports: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` funds by peak net worth in the latest file with valid data.

    Files are tried newest first, so older ones are never parsed. The result is materialized.
    """
    if limit <= 0:
        raise ValueError(f"The fund limit must be positive, not {limit}")
    months = [
        row[0] for row in reports.select("source_month").dropna().distinct().collect()
    ]
    for month in sorted(months, reverse=True) or [None]:
        peaks = (
            reports.filter(F.col("source_month") == F.lit(month))
            .groupBy("fund_cnpj", "source_month")
            .agg(F.max("net_worth").alias("peak_net_worth"))
            .select("fund_cnpj", "peak_net_worth", "source_month")
        )
        top_funds = materialize(
            top_k(peaks.dropna(), [F.desc("peak_net_worth"), "fund_cnpj"], limit)
        )
        if not top_funds.isEmpty():
            break
    return top_funds


def restrict_to_files(reports: DataFrame, months: Period | None) -> DataFrame:
    """Filter reports by source file month, regardless of report date. ``None`` keeps all rows."""
    return (
        reports
        if months is None
        else reports.filter(in_period(F.col("source_month"), months))
    )


def restrict_to_funds(df: DataFrame, funds: DataFrame | None) -> DataFrame:
    """Filter rows to the given funds. ``None`` keeps all rows; an empty table keeps none."""
    if funds is None:
        return df
    return df.join(funds.select("fund_cnpj"), "fund_cnpj", "left_semi").select(
        *df.columns
    )
