"""Recurring business analyses built on the dimensional model.

Unlike the marts, these keep null labels as separate groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cotista.functions.aggregates import compound_return
from cotista.operators.flows import roll_up_flows
from cotista.operators.ranking import number_rows, number_rows_within
from cotista.plans.marts import customer_flows, customer_type_flows, daily_product_flows
from cotista.runtime import materialize
from cotista.settings import FIXED_INCOME


def net_worth_history(fund_fact: DataFrame) -> DataFrame:
    """Return each fund's monthly net worth and its rank within that month."""
    net_worths = fund_fact.select(
        "month_start", "fund_cnpj", "public_fund_name", "net_worth"
    )
    ranked = number_rows_within(
        net_worths, "month_start", [F.desc("net_worth"), "fund_cnpj"]
    )
    return ranked.select(
        "month_start", "position", "fund_cnpj", "public_fund_name", "net_worth"
    )


def accumulated_return_ranking(fund_fact: DataFrame) -> DataFrame:
    """Rank all funds by compound return, excluding months with a return of -100% or lower."""
    fund_returns = (
        fund_fact.filter(F.col("monthly_return") > -1)
        .groupBy("fund_cnpj", "public_fund_name")
        .agg(compound_return(F.col("monthly_return")).alias("accumulated_return"))
    )
    return number_rows(
        materialize(fund_returns), [F.desc("accumulated_return"), "fund_cnpj"]
    )


def flows_by_fund_type(
    fact: DataFrame, dates: DataFrame, funds: DataFrame
) -> DataFrame:
    """Aggregate subscriptions, redemptions and net flow by month and fund type."""
    monthly_flows = roll_up_flows(
        daily_product_flows(fact, dates, funds), "month_start", "fund_type"
    )
    return monthly_flows.drop("transaction_count").withColumnRenamed(
        "net_flow_amount", "net_flow"
    )


def applications_by_profile(
    fact: DataFrame, customers: DataFrame, funds: DataFrame
) -> DataFrame:
    """Rank investor profiles by subscription volume within each fund type."""
    investor_flows = customer_type_flows(fact, customers, funds)
    profile_flows = roll_up_flows(investor_flows, "fund_type", "investor_profile")
    return rank_profiles(
        profile_flows.select("fund_type", "investor_profile", "applications")
    )


def rank_profiles(profile_flows: DataFrame) -> DataFrame:
    """Rank profiles by subscriptions within each fund type, given one row per type and profile."""
    window = Window.partitionBy("fund_type").orderBy(
        F.desc("applications"), F.asc_nulls_last("investor_profile")
    )
    position = F.row_number().over(window).cast("bigint").alias("position")
    return profile_flows.select(
        "fund_type", position, *profile_flows.drop("fund_type").columns
    )


def applications_by_city(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank all cities by subscription volume."""
    city_totals = roll_up_flows(
        customer_flows(fact, customers), "city", "state"
    ).select(
        "city", "state", "applications", F.col("net_flow_amount").alias("net_flow")
    )
    return number_rows(
        city_totals,
        [F.desc("applications"), F.asc_nulls_last("state"), F.asc_nulls_last("city")],
    )


def selic_vs_fixed_income(
    fact: DataFrame, dates: DataFrame, funds: DataFrame, macro: DataFrame
) -> DataFrame:
    """Join the Selic policy rate to fixed-income net flow, for months that have both."""
    flows = flows_by_fund_type(
        fact, dates, funds.filter(F.col("fund_type") == FIXED_INCOME)
    )
    return flows.join(macro, "month_start").select(
        "month_start",
        "selic_monthly_pct",
        F.col("net_flow").alias("renda_fixa_net_flow"),
    )


def ipca_vs_fund_returns(fund_fact: DataFrame, macro: DataFrame) -> DataFrame:
    """Join each fund's monthly return (a fraction) to that month's IPCA inflation (in percent)."""
    return fund_fact.join(macro, "month_start").select(
        "month_start",
        "fund_cnpj",
        "public_fund_name",
        "ipca_monthly_pct",
        "monthly_return",
    )


def market_vs_benchmark(market: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """Return the monthly return and volatility of the given tickers, in long format."""
    return market.filter(F.col("ticker").isin(*tickers)).select(
        "month_start", "ticker", "monthly_return", "volatility"
    )


def mean_return_risk_ranking(fund_fact: DataFrame) -> DataFrame:
    """Rank all funds by mean return over mean volatility; the risk mart uses compound return."""
    fund_averages = fund_fact.groupBy("fund_cnpj", "public_fund_name").agg(
        F.avg("monthly_return").alias("avg_monthly_return"),
        F.avg("volatility").alias("avg_daily_volatility"),
    )
    ratio = F.try_divide("avg_monthly_return", "avg_daily_volatility")
    fund_ratios = materialize(fund_averages.withColumn("return_risk_ratio", ratio))
    return number_rows(fund_ratios, [F.desc("return_risk_ratio"), "fund_cnpj"])
