"""Named queries for warehouse tables, business questions and dashboard data.

Each query takes a Spark session and computes its result from the raw data directory. Those that
accept ``lake_dir`` also publish the table there, or to a temporary directory if it is omitted.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cotista.plans import analyses, dashboard, universe
from cotista.plans.publish import publish_tables
from cotista.plans.tables import Tables
from cotista.runtime import materialize
from cotista.schemas import MARTS
from cotista.settings import DEFAULT_FUND_LIMIT, Period
from cotista.storage.lake import Lake

# Default period for the detail table and the time-series charts.
REVIEW_PERIOD = Period(date(2021, 3, 15), date(2026, 11, 1))


def select_top_funds(
    spark: SparkSession, raw_dir: str, limit: int = DEFAULT_FUND_LIMIT
) -> DataFrame:
    """Return the largest funds by peak net worth in the latest monthly file with valid data."""
    return universe.select_largest_funds(
        Tables(spark, raw_dir)["bronze_fund_reports"], limit
    )


def load_fund_reports(
    spark: SparkSession, raw_dir: str, funds: DataFrame | None = None
) -> DataFrame:
    """Load the full history of typed reports, optionally filtered by a table of ``fund_cnpj``."""
    return universe.restrict_to_funds(
        Tables(spark, raw_dir)["bronze_fund_reports"], funds
    )


# Silver


def silver_internal_transactions(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the cleaned ledger: typed transactions with a non-null date and product key."""
    return _publish(spark, raw_dir, lake_dir, "silver_internal_transactions")


def silver_internal_accounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return all accounts, with parsed opening dates."""
    return Tables(spark, raw_dir)["silver_internal_accounts"]


def silver_cvm_fund_daily(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the cleaned daily reports, with daily net flow and return."""
    return _publish(spark, raw_dir, lake_dir, "silver_cvm_fund_daily")


def silver_cvm_registry(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the registry deduplicated to the first record per fund."""
    return Tables(spark, raw_dir)["silver_cvm_registry"]


def silver_macro_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the policy rate and inflation, aligned by date."""
    return Tables(spark, raw_dir)["silver_macro_daily"]


def silver_market_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return closing prices, each with its return since the previous close."""
    return Tables(spark, raw_dir)["silver_market_daily"]


# Dimensions and facts


def dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the customer dimension."""
    return Tables(spark, raw_dir)["dim_customer"]


def dim_fund(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the product dimension."""
    return Tables(spark, raw_dir)["dim_fund"]


def fact_transactions(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the transaction fact table, with each amount split into flow columns."""
    return _publish(spark, raw_dir, lake_dir, "fact_transactions")


def fact_public_fund_monthly(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish size, flows, return and volatility per named fund and month."""
    return _publish(spark, raw_dir, lake_dir, "fact_public_fund_monthly")


def fact_macro_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the policy rate and inflation per month."""
    return Tables(spark, raw_dir)["fact_macro_monthly"]


def fact_market_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the last close, return and volatility per ticker and month."""
    return Tables(spark, raw_dir)["fact_market_monthly"]


# Marts


def gold_public_funds_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return monthly metrics per named fund, with a base-100 return index."""
    return Tables(spark, raw_dir)["gold_public_funds_monthly"]


def gold_risk_return(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Summarize each named fund's return, risk, size and net flow over its full history."""
    return Tables(spark, raw_dir)["gold_risk_return"]


def gold_internal_flows_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return ledger flows per month and product."""
    return Tables(spark, raw_dir)["gold_internal_flows_monthly"]


def gold_investor_profile_fund_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return ledger flows and investor counts per fund type and investor profile."""
    return Tables(spark, raw_dir)["gold_investor_profile_fund_type"]


def gold_city_investment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return ledger flows and investor counts per city."""
    return Tables(spark, raw_dir)["gold_city_investment"]


def gold_macro_funds_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return monthly macro indicators joined to fixed-income flows and public fund performance."""
    return Tables(spark, raw_dir)["gold_macro_funds_monthly"]


def gold_market_comparison_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compare the listed fund with the benchmark index by month."""
    return Tables(spark, raw_dir)["gold_market_comparison_monthly"]


# Business questions


def net_worth_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return each fund's net worth and rank by month."""
    return analyses.net_worth_history(
        Tables(spark, raw_dir)["fact_public_fund_monthly"]
    )


def accumulated_return_ranking(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rank funds by cumulative return, excluding months of total loss."""
    return analyses.accumulated_return_ranking(
        Tables(spark, raw_dir)["fact_public_fund_monthly"]
    )


def flows_by_fund_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return monthly inflows and outflows per fund type."""
    tables = Tables(spark, raw_dir)
    return analyses.flows_by_fund_type(
        tables["fact_transactions"], tables["dim_date"], tables["dim_fund"]
    )


def applications_by_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rank investor profiles by subscriptions to each fund type."""
    tables = Tables(spark, raw_dir)
    return analyses.applications_by_profile(
        tables["fact_transactions"], tables["dim_customer"], tables["dim_fund"]
    )


def applications_by_city(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rank cities by subscriptions."""
    tables = Tables(spark, raw_dir)
    return analyses.applications_by_city(
        tables["fact_transactions"], tables["dim_customer"]
    )


def selic_vs_fixed_income(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compare fixed-income flows with the policy rate over time."""
    tables = Tables(spark, raw_dir)
    return analyses.selic_vs_fixed_income(
        tables["fact_transactions"],
        tables["dim_date"],
        tables["dim_fund"],
        tables["fact_macro_monthly"],
    )


def ipca_vs_fund_returns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compare each fund's return with inflation over time."""
    tables = Tables(spark, raw_dir)
    return analyses.ipca_vs_fund_returns(
        tables["fact_public_fund_monthly"], tables["fact_macro_monthly"]
    )


def market_vs_benchmark(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compare the listed fund's return and volatility with the benchmark's."""
    tables = Tables(spark, raw_dir)
    tickers = [tables.settings.asset_ticker, tables.settings.benchmark_ticker]
    return analyses.market_vs_benchmark(tables["fact_market_monthly"], tickers)


def mean_return_risk_ranking(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rank funds by the ratio of mean return to volatility."""
    return analyses.mean_return_risk_ranking(
        Tables(spark, raw_dir)["fact_public_fund_monthly"]
    )


# Dashboard


def period_bounds(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the first and last month of the monthly marts, the widest selectable period."""
    tables = Tables(spark, raw_dir)
    monthly_marts = [
        tables[name]
        for name, schema in MARTS.items()
        if "month_start" in schema.columns
    ]
    return dashboard.period_bounds(monthly_marts, tables.settings.as_of)


def overview_kpis(
    spark: SparkSession, raw_dir: str, period: Period | None = None
) -> DataFrame:
    """Return the five overview KPIs and their display strings."""
    tables = Tables(spark, raw_dir)
    return dashboard.overview_kpis(
        tables["gold_public_funds_monthly"],
        tables["gold_internal_flows_monthly"],
        period,
    )


def top_funds_history(
    spark: SparkSession, raw_dir: str, period: Period | None = None
) -> DataFrame:
    """Return the net worth history of the eight largest funds."""
    return dashboard.top_funds_history(
        gold_public_funds_monthly(spark, raw_dir), period
    )


def top_accumulated_returns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the ten funds with the highest compound return."""
    return dashboard.top_accumulated_returns(gold_risk_return(spark, raw_dir))


def monthly_flow_volumes(
    spark: SparkSession, raw_dir: str, period: Period | None = None
) -> DataFrame:
    """Return monthly subscriptions and redemptions in long format."""
    return dashboard.monthly_flow_volumes(
        gold_internal_flows_monthly(spark, raw_dir), period
    )


def top_net_flow_months(
    spark: SparkSession, raw_dir: str, period: Period | None = None
) -> DataFrame:
    """Return the twelve months with the highest net flow."""
    return dashboard.top_net_flow_months(
        gold_internal_flows_monthly(spark, raw_dir), period
    )


def fund_table(
    spark: SparkSession, raw_dir: str, period: Period | None = REVIEW_PERIOD
) -> DataFrame:
    """Return all monthly fund rows in the period, sorted by net worth descending."""
    return dashboard.fund_table(
        materialize(gold_public_funds_monthly(spark, raw_dir)), period
    )


def formatted_fund_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Format each fund's monthly amounts and return in Brazilian notation."""
    return dashboard.formatted_fund_report(gold_public_funds_monthly(spark, raw_dir))


def profile_ranking(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rank investor profiles by subscriptions within each fund type."""
    return dashboard.profile_ranking(gold_investor_profile_fund_type(spark, raw_dir))


def top_cities(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the top fifteen cities by subscriptions."""
    return dashboard.top_cities(gold_city_investment(spark, raw_dir))


def macro_panel_series(
    spark: SparkSession, raw_dir: str, period: Period | None = REVIEW_PERIOD
) -> DataFrame:
    """Return the series for both macro charts within the period."""
    return dashboard.macro_panel_series(
        gold_macro_funds_monthly(spark, raw_dir), period
    )


def market_index_series(
    spark: SparkSession, raw_dir: str, period: Period | None = REVIEW_PERIOD
) -> DataFrame:
    """Return the listed fund and benchmark index series within the period, in long format."""
    return dashboard.market_index_series(
        gold_market_comparison_monthly(spark, raw_dir), period
    )


def risk_return_ranking(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the top fifteen funds by risk-adjusted compound return."""
    return dashboard.risk_return_ranking(gold_risk_return(spark, raw_dir))


def _publish(
    spark: SparkSession, raw_dir: str, lake_dir: str | None, name: str
) -> DataFrame:
    return publish_tables(Lake(spark, lake_dir), [name], raw_dir)[name]
