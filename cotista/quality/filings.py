"""Data quality checks for public fund filings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotista.functions.aggregates import last_non_null
from cotista.functions.names import invalid_name_reason
from cotista.functions.parsing import parse_date
from cotista.plans.silver import filter_valid_reports
from cotista.sources.filings import get_arrival_order_columns


def find_rejected_reports(raw_reports: DataFrame) -> DataFrame:
    """Return the raw reports excluded from silver, with the first matching rejection ``reason``."""
    reason = F.when(F.col("cnpj_fundo").isNull(), "no_fund_id").when(
        parse_date(F.col("dt_comptc")).isNull(), "invalid_date"
    )
    return raw_reports.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def summarize_file_quality(reports: DataFrame) -> DataFrame:
    """Count rejected rows and issues in accepted rows for each monthly file of typed reports."""
    is_valid = F.col("fund_cnpj").isNotNull() & F.col("date").isNotNull()
    file_metrics = reports.groupBy("source_month").agg(
        F.count("*").alias("row_count"),
        F.count_if(~is_valid).alias("rejected_rows"),
        F.count_if(is_valid & F.col("share_value").isNull()).alias("no_share_value"),
        F.count_if(is_valid & F.col("net_worth").isNull()).alias("no_net_worth"),
        F.count_if(is_valid & (F.col("date") < F.col("source_month"))).alias(
            "late_rows"
        ),
    )
    # Count only the first report per fund and date; every other accepted row is a duplicate.
    first_report_counts = (
        filter_valid_reports(reports)
        .groupBy("fund_cnpj", "date")
        .agg(
            F.min_by(
                "source_month", F.struct(*get_arrival_order_columns(reports))
            ).alias("source_month")
        )
        .groupBy("source_month")
        .agg(F.count("*").alias("first_reports"))
    )
    duplicate_count = (
        F.col("row_count")
        - F.col("rejected_rows")
        - F.coalesce("first_reports", F.lit(0))
    )
    summary = file_metrics.join(first_report_counts, "source_month", "left")
    return summary.withColumn("repeated_days", duplicate_count).drop("first_reports")


def find_unnamed_funds(reports: DataFrame, registry: DataFrame) -> DataFrame:
    """Return reporting funds excluded from gold by name validation, with their reason and size."""
    name_checks = registry.select(
        "fund_cnpj",
        F.lit(True).alias("registered"),
        invalid_name_reason(F.col("public_fund_name"), F.col("fund_cnpj")).alias(
            "problem"
        ),
    )
    reason = F.when(F.col("registered"), F.col("problem")).otherwise("not_registered")
    return (
        filter_valid_reports(reports)
        .groupBy("fund_cnpj")
        .agg(
            F.count("*").alias("report_rows"),
            last_non_null(
                "net_worth", "date", *get_arrival_order_columns(reports)
            ).alias("last_net_worth"),
        )
        .join(name_checks, "fund_cnpj", "left")
        .select("fund_cnpj", reason.alias("reason"), "report_rows", "last_net_worth")
        .filter(F.col("reason").isNotNull())
    )


def find_net_worth_breaks(fund_daily: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return days whose net worth doesn't reconcile with the previous report, price and flows.

    A day is flagged if the difference exceeds ``tolerance`` times the previous net worth.
    ``fund_daily`` has one row per fund and date, so the number of calendar days bounds the size
    of each window partition.
    """
    fund_window = Window.partitionBy("fund_cnpj").orderBy("date")

    def flow_or_zero(column: str) -> Column:
        return F.coalesce(F.col(column).cast("double"), F.lit(0.0))

    prev_net_worth = F.col("previous_worth")
    prev_price = F.col("previous_price")
    revalued = F.try_divide(prev_net_worth * F.col("share_value"), prev_price)
    expected = (
        revalued + flow_or_zero("daily_application") - flow_or_zero("daily_redemption")
    )
    return (
        fund_daily.withColumns(
            {
                "previous_date": F.lag("date").over(fund_window),
                "previous_worth": F.lag("net_worth").over(fund_window).cast("double"),
                "previous_price": F.lag("share_value").over(fund_window),
            }
        )
        .filter((prev_net_worth > 0) & (prev_price > 0))
        .filter(F.abs(F.col("net_worth") - expected) > tolerance * prev_net_worth)
        .withColumn("expected_net_worth", expected)
        .select("fund_cnpj", "date", "previous_date", "net_worth", "expected_net_worth")
    )


def find_price_spikes(fund_daily: DataFrame, factor: float = 5.0) -> DataFrame:
    """Return days priced at least ``factor`` times above or below both adjacent positive prices.

    These outliers indicate a misplaced decimal separator. They don't affect the compound return,
    but inflate the fund's mean return and volatility, which distorts every risk ranking.
    """
    fund_window = Window.partitionBy("fund_cnpj").orderBy("date")
    price = F.col("share_value")
    prev_price = F.col("previous_price")
    next_price = F.col("next_price")
    too_high = (price >= factor * prev_price) & (price >= factor * next_price)
    too_low = (price * factor <= prev_price) & (price * factor <= next_price)
    return (
        fund_daily.filter(price > 0)
        .select(
            "fund_cnpj",
            "date",
            *get_arrival_order_columns(fund_daily),
            F.lag(price).over(fund_window).alias("previous_price"),
            price,
            F.lead(price).over(fund_window).alias("next_price"),
        )
        .filter(too_high | too_low)
    )


def find_restatements(reports: DataFrame) -> DataFrame:
    """Return each fund and date whose first and latest filings differ in price or net worth."""
    columns = ("source_month", "share_value", "net_worth")
    first_and_latest = (
        filter_valid_reports(reports)
        .groupBy("fund_cnpj", "date")
        .agg(
            F.count("*").alias("filings"),
            *(
                agg_func(column, F.struct(*get_arrival_order_columns(reports))).alias(
                    f"{prefix}_{column}"
                )
                for column in columns
                for prefix, agg_func in (("first", F.min_by), ("latest", F.max_by))
            ),
        )
    )
    same_price = F.equal_null("first_share_value", "latest_share_value")
    return first_and_latest.filter(
        ~(same_price & F.equal_null("first_net_worth", "latest_net_worth"))
    )
