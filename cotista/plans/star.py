"""The dimensional model: three dimensions and four fact tables.

Ledger products (``fund_key``) and public funds (``fund_cnpj``) are unrelated sets. Their fact
tables can only be joined by month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotista.functions.aggregates import (
    compound_return,
    last_non_null,
    money_sum,
    sample_stddev,
)
from cotista.functions.dates import calendar_parts, date_key
from cotista.functions.names import invalid_name_reason
from cotista.operators.columns import conform_to_schema
from cotista.operators.flows import net_flow, split_flows
from cotista.schemas import MODEL
from cotista.settings import Period
from cotista.sources.filings import get_arrival_order_columns


def build_date_dimension(spark: SparkSession, period: Period) -> DataFrame:
    """Return one row per day of the period."""
    date_expr = F.date_add(F.lit(period.start), F.col("id").cast("int"))
    dates = spark.range(period.days, numPartitions=1).select(date_expr.alias("date"))
    return conform_to_schema(
        dates.withColumns(calendar_parts("date")), MODEL["dim_date"]
    )


def build_customer_dimension(customers: DataFrame) -> DataFrame:
    """Return one row per customer, with current attributes only."""
    return conform_to_schema(customers, MODEL["dim_customer"])


def build_fund_dimension(products: DataFrame) -> DataFrame:
    """Return one row per product in the catalogue."""
    return conform_to_schema(products, MODEL["dim_fund"])


def build_transaction_fact(transactions: DataFrame) -> DataFrame:
    """Return one row per transaction, splitting amounts into subscription, redemption, net flow."""
    fact_df = split_flows(transactions).withColumn(
        "date_key", date_key("transaction_date")
    )
    return conform_to_schema(fact_df, MODEL["fact_transactions"])


def select_named_funds(registry: DataFrame) -> DataFrame:
    """Return the CNPJ and name of funds with a valid name. Only these reach the gold layer."""
    invalid_reason = invalid_name_reason(F.col("public_fund_name"), F.col("fund_cnpj"))
    return registry.filter(invalid_reason.isNull()).select(
        "fund_cnpj", "public_fund_name"
    )


def aggregate_fund_months(fund_daily: DataFrame) -> DataFrame:
    """Aggregate daily reports by fund and month, including the month's ``closing_price``."""
    order_by = ["date", *get_arrival_order_columns(fund_daily)]
    monthly_df = fund_daily.groupBy("fund_cnpj", "month_start").agg(
        last_non_null("net_worth", *order_by).alias("net_worth"),
        last_non_null("quota_holders", *order_by).alias("quota_holders"),
        last_non_null("share_value", *order_by).alias("closing_price"),
        money_sum("daily_application").alias("monthly_application"),
        money_sum("daily_redemption").alias("monthly_redemption"),
        *_return_measures(),
    )
    return monthly_df.withColumn(
        "monthly_net_flow", net_flow("monthly_application", "monthly_redemption")
    )


def build_public_fund_fact(fund_daily: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per named fund and month, aggregating first to reduce the join input."""
    fact_df = aggregate_fund_months(fund_daily).join(
        select_named_funds(registry), "fund_cnpj"
    )
    return conform_to_schema(fact_df, MODEL["fact_public_fund_monthly"])


def build_macro_fact(macro_daily: DataFrame) -> DataFrame:
    """Return each month's uncompounded sum of daily policy rates and its latest inflation figure.

    Rates are summed in ascending order, so months with the same rates get bit-identical
    floating-point sums. The collected array holds at most 31 rates per month.
    """
    sorted_rates = F.sort_array(F.collect_list("selic_daily_pct"))
    monthly_df = macro_daily.groupBy(F.col("month").alias("month_start")).agg(
        F.aggregate(sorted_rates, F.lit(0.0), lambda acc, rate: acc + rate).alias(
            "selic_monthly_pct"
        ),
        last_non_null("ipca_monthly_pct", "date").alias("ipca_monthly_pct"),
    )
    return conform_to_schema(monthly_df, MODEL["fact_macro_monthly"])


def build_market_fact(market_daily: DataFrame) -> DataFrame:
    """Return one row per ticker and month, with its last close, compound return and volatility."""
    monthly_df = market_daily.groupBy(
        "ticker", F.col("month").alias("month_start")
    ).agg(
        last_non_null("close", "date", "quote_id", "position").alias("month_close"),
        *_return_measures(),
    )
    return conform_to_schema(monthly_df, MODEL["fact_market_monthly"])


def _return_measures() -> list[Column]:
    return [
        compound_return(F.col("daily_return")).alias("monthly_return"),
        sample_stddev(F.col("daily_return")).alias("volatility"),
    ]
