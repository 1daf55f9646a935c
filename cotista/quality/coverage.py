"""Completeness checks for the expected monthly report files."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotista.functions.dates import month_start
from cotista.settings import Settings

log = logging.getLogger(__name__)


class MissingMonthsError(RuntimeError):
    """Raised when monthly report files from past years are missing."""


def monthly_coverage(reports: DataFrame, settings: Settings) -> DataFrame:
    """Count the rows and funds in each monthly file that the run covers, up to its as-of month.

    A month without rows is ``pending`` in the as-of year, whose files may not be published yet,
    and ``missing`` in earlier years.
    """
    end_date = min(settings.calendar.end, settings.as_of)
    month_count = (end_date.year - settings.calendar.start.year) * 12 + end_date.month
    expected_months = reports.sparkSession.range(month_count, numPartitions=1).select(
        F.add_months(F.lit(settings.calendar.start), F.col("id").cast("int")).alias(
            "month_start"
        )
    )
    monthly_counts = reports.groupBy(
        month_start("source_month").alias("month_start")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("fund_cnpj").alias("fund_count"),
    )
    status = (
        F.when(F.col("row_count") > 0, "present")
        .when(F.year("month_start") == settings.as_of.year, "pending")
        .otherwise("missing")
    )
    return (
        expected_months.join(monthly_counts, "month_start", "left")
        .fillna(0)
        .withColumn("status", status)
    )


def report_gaps(coverage: DataFrame, strict: bool = False) -> dict[date, str]:
    """Log and return the months without a file. If ``strict``, raise when any is ``missing``."""
    gaps_df = coverage.filter(F.col("status") != "present").select(
        "month_start", "status"
    )
    gaps = dict(sorted(gaps_df.collect()))
    for month, status in gaps.items():
        log.warning("The fund report file of %s is %s", f"{month:%Y-%m}", status)
    missing_months = [
        f"{month:%Y-%m}" for month, status in gaps.items() if status == "missing"
    ]
    if strict and missing_months:
        raise MissingMonthsError(f"No fund report file for {', '.join(missing_months)}")
    return gaps
