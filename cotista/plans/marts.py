"""The seven dashboard marts, built from the dimensional model.

Marts exclude null dimension labels, so transactions with an unmatched or unlabelled product or
customer are dropped. :mod:`cotista.quality.reconciliation` accounts for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotista.functions.aggregates import compound_return, last_non_null, money_sum
from cotista.operators.columns import conform_to_schema
from cotista.operators.flows import aggregate_flows, roll_up_flows
from cotista.operators.series import return_index
from cotista.schemas import MARTS
from cotista.settings import FIXED_INCOME


def public_funds_monthly(fund_fact: DataFrame) -> DataFrame:
    """Return one row per fund and month, with the fund's return index."""
    return conform_to_schema(
        with_return_index(fund_fact), MARTS["gold_public_funds_monthly"]
    )


def with_return_index(fund_months: DataFrame) -> DataFrame:
    """Add a base-100 index and the cumulative return, both including the first month's return."""
    return fund_months.withColumn(
        "return_index_base_100",
        return_index("monthly_return", "fund_cnpj", "month_start"),
    ).withColumn("accumulated_return", F.col("return_index_base_100") / 100 - 1)


def risk_return(fund_fact: DataFrame) -> DataFrame:
    """Return one row per fund, with the ratio of compound return to mean daily volatility."""
    total_return = F.coalesce(compound_return(F.col("monthly_return")), F.lit(0.0))
    fund_stats = fund_fact.groupBy("fund_cnpj", "public_fund_name").agg(
        F.avg("monthly_return").alias("avg_monthly_return"),
        total_return.alias("accumulated_return"),
        F.avg("volatility").alias("avg_daily_volatility"),
        last_non_null("net_worth", "month_start").alias("last_net_worth"),
        money_sum("monthly_net_flow").alias("total_net_flow"),
        F.count("*").alias("months_count"),
    )
    ratio = F.try_divide("accumulated_return", "avg_daily_volatility")
    return conform_to_schema(
        fund_stats.withColumn("return_risk_ratio", ratio), MARTS["gold_risk_return"]
    )


def internal_flows_monthly(
    fact: DataFrame, dates: DataFrame, funds: DataFrame
) -> DataFrame:
    """Aggregate flows by calendar month and product."""
    daily_flows = daily_product_flows(
        fact, dates, funds.dropna(subset=["fund_name", "fund_type"])
    )
    monthly_flows = roll_up_flows(
        daily_flows,
        "month_start",
        "year",
        "month",
        "fund_key",
        "fund_name",
        "fund_type",
    )
    return conform_to_schema(monthly_flows, MARTS["gold_internal_flows_monthly"])


def investor_profile_fund_type(
    fact: DataFrame,
    customers: DataFrame,
    funds: DataFrame,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Aggregate flows and count distinct investors by fund type and investor profile.

    Pass the materialized :func:`investor_groups` of these tables as ``groups`` to skip a fact scan.
    """
    keys = ["fund_type", "investor_profile"]
    if groups is None:
        dimensions = customers.dropna(subset="investor_profile"), funds.dropna(
            subset="fund_type"
        )
        totals = customer_type_flows(fact, *dimensions)
        investor_count = F.count("*")
    else:
        totals = groups.dropna(subset=keys)
        investor_count = F.sum("investor_count")
    profile_flows = roll_up_flows(totals, *keys, investor_count=investor_count)
    return conform_to_schema(profile_flows, MARTS["gold_investor_profile_fund_type"])


def city_investment(
    fact: DataFrame, customers: DataFrame, groups: DataFrame | None = None
) -> DataFrame:
    """Aggregate flows and count distinct investors by state and city, including unmatched products.

    ``groups`` is the materialized :func:`investor_groups`, valid only if product keys are unique.
    """
    keys = ["state", "city"]
    if groups is None:
        totals = customer_flows(fact, customers.dropna(subset=keys))
        investor_count = F.count("*")
    else:
        totals = groups.dropna(subset=keys)
        investor_count = F.sum("customer_count")
    city_flows = roll_up_flows(totals, *keys, investor_count=investor_count)
    return conform_to_schema(city_flows, MARTS["gold_city_investment"])


def investor_groups(
    fact: DataFrame, customers: DataFrame, funds: DataFrame
) -> DataFrame:
    """Pre-aggregate flows by city, profile and fund type for both investor marts, keeping nulls.

    ``investor_count`` counts a customer under each of their fund types. ``customer_count`` counts
    them under only one, so it is additive across fund types.
    """
    customer_totals = customer_type_flows(fact, customers, funds, how="left")
    min_fund_type = F.min("fund_type").over(Window.partitionBy("customer_id"))
    return roll_up_flows(
        customer_totals.withColumn(
            "counts_here", F.col("fund_type").eqNullSafe(min_fund_type)
        ),
        "state",
        "city",
        "investor_profile",
        "fund_type",
        investor_count=F.count("*"),
        customer_count=F.count_if("counts_here"),
    )


def macro_funds_monthly(
    macro: DataFrame, flows: DataFrame | None, fund_fact: DataFrame | None
) -> DataFrame:
    """Join monthly macro indicators to fixed-income flows and public fund performance.

    The columns from ``flows`` or ``fund_fact`` are null if that table is ``None``.
    """
    monthly_df = macro
    if flows is not None:
        fixed_income = flows.filter(F.col("fund_type") == FIXED_INCOME).groupBy(
            "month_start"
        )
        totals = fixed_income.agg(
            money_sum("applications").alias("renda_fixa_applications"),
            money_sum("redemptions").alias("renda_fixa_redemptions"),
            money_sum("net_flow_amount").alias("renda_fixa_net_flow"),
        )
        monthly_df = monthly_df.join(totals, "month_start", "left")
    if fund_fact is not None:
        performance = fund_fact.groupBy("month_start").agg(
            F.avg("monthly_return").alias("avg_public_fund_return"),
            F.avg("volatility").alias("avg_public_fund_volatility"),
            money_sum("monthly_net_flow").alias("total_public_net_flow"),
        )
        monthly_df = monthly_df.join(performance, "month_start", "left")
    return conform_to_schema(monthly_df, MARTS["gold_macro_funds_monthly"], pad=True)


def market_comparison_monthly(
    market: DataFrame, asset: str, benchmark: str
) -> DataFrame:
    """Compare the asset with the benchmark for every month in which any ticker has a close."""

    def pivot_value(ticker: str, column: str) -> Column:
        return F.max(F.when(F.col("ticker") == ticker, F.col(column)))

    indexed_df = market.withColumn(
        "index", return_index("monthly_return", "ticker", "month_start")
    )
    monthly_df = indexed_df.groupBy("month_start").agg(
        pivot_value(asset, "monthly_return").alias("asset_return"),
        pivot_value(benchmark, "monthly_return").alias("benchmark_return"),
        pivot_value(asset, "index").alias("asset_index_base_100"),
        pivot_value(benchmark, "index").alias("benchmark_index_base_100"),
    )
    spread = F.col("asset_return") - F.col("benchmark_return")
    return conform_to_schema(
        monthly_df.withColumn("asset_minus_benchmark_return", spread),
        MARTS["gold_market_comparison_monthly"],
    )


def daily_product_flows(
    fact: DataFrame, dates: DataFrame, funds: DataFrame
) -> DataFrame:
    """Aggregate flows by day and product, then inner join both dimensions."""
    return (
        aggregate_flows(fact, "date_key", "fund_key")
        .join(dates, "date_key")
        .join(funds, "fund_key")
    )


def customer_flows(fact: DataFrame, customers: DataFrame, *keys: str) -> DataFrame:
    """Aggregate flows by matched customer and ``keys``, so row counts give investor counts."""
    return aggregate_flows(fact, "customer_id", *keys).join(customers, "customer_id")


def customer_type_flows(
    fact: DataFrame, customers: DataFrame, funds: DataFrame, how: str = "inner"
) -> DataFrame:
    """Aggregate flows by matched customer and fund type; ``left`` keeps unmatched products."""
    enriched_df = fact.join(funds.select("fund_key", "fund_type"), "fund_key", how)
    return customer_flows(enriched_df, customers, "fund_type")
