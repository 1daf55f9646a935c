"""Datasets for the dashboard's charts and KPIs, computed only from the marts.

A period filters rows on ``month_start``. Returns and indexes always cover the full history, so
filtering by period never rebases them. Each function declares its required columns and raises
:class:`~cotista.operators.columns.MissingColumnsError` if a mart lacks any.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotista.functions.aggregates import money_sum
from cotista.functions.dates import month_label
from cotista.functions.formatting import (
    city_label,
    format_brl,
    format_brl_compact,
    format_pct,
)
from cotista.operators.columns import filter_period, select_required, union_by_name
from cotista.operators.dedupe import keep_latest_row
from cotista.operators.ranking import number_rows, top_k
from cotista.plans.analyses import rank_profiles
from cotista.settings import Period

_FUND_COLUMNS = ("fund_cnpj", "public_fund_name")
_FLOW_COLUMNS = ("applications", "redemptions", "net_flow_amount")
_COUNT_COLUMNS = ("investor_count", "transaction_count")


def period_bounds(monthly_marts: Iterable[DataFrame], as_of: date) -> DataFrame:
    """Return the first and last month across the marts; both are ``as_of`` if all are empty."""
    months = union_by_name(
        select_required(mart, "month_start") for mart in monthly_marts
    )
    return months.agg(
        F.coalesce(F.min("month_start"), F.lit(as_of)).alias("first_month"),
        F.coalesce(F.max("month_start"), F.lit(as_of)).alias("last_month"),
    )


def overview_kpis(
    funds: DataFrame, flows: DataFrame, period: Period | None = None
) -> DataFrame:
    """Return the five overview KPIs with their display strings, one per row."""
    per_fund = (
        _select_period(funds, period, "fund_cnpj", "net_worth", "monthly_return")
        .groupBy("fund_cnpj")
        .agg(
            F.max_by("net_worth", "month_start").alias("latest_net_worth"),
            F.sum("monthly_return").alias("return_sum"),
            F.count("monthly_return").alias("return_count"),
        )
    )
    fund_summary = per_fund.agg(
        money_sum("latest_net_worth").alias("net_worth"),
        F.try_divide(F.sum("return_sum"), F.sum("return_count")).alias(
            "avg_monthly_return"
        ),
    )
    flow_summary = _select_period(flows, period, *_FLOW_COLUMNS).agg(
        *(money_sum(name).alias(name) for name in _FLOW_COLUMNS)
    )
    return_text = format_pct(F.col("avg_monthly_return"))
    return_kpi = _kpi_struct("avg_monthly_return", return_text, return_text)
    fund_kpis = F.array(_money_kpi("net_worth"), return_kpi)
    flow_kpis = F.array(*map(_money_kpi, _FLOW_COLUMNS))
    return fund_summary.select(F.inline(fund_kpis)).unionByName(
        flow_summary.select(F.inline(flow_kpis))
    )


def top_funds_history(
    funds: DataFrame, period: Period | None = None, k: int = 8
) -> DataFrame:
    """Return the net worth history of the top ``k`` funds by latest net worth.

    The chart draws one line per name, so smaller funds that share a selected name are included.
    """
    history = _select_period(funds, period, *_FUND_COLUMNS, "net_worth")
    latest = keep_latest_row(history, ["fund_cnpj"], ["month_start"])
    top_names = (
        latest.orderBy(F.desc("net_worth"), "fund_cnpj")
        .limit(k)
        .select("public_fund_name")
    )
    return history.join(top_names, "public_fund_name", "left_semi").select(
        "fund_cnpj", "month_start", "public_fund_name", "net_worth"
    )


def top_accumulated_returns(risk_return: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` funds by compound return."""
    funds = select_required(risk_return, *_FUND_COLUMNS, "accumulated_return")
    return top_k(funds, [F.desc("accumulated_return"), "fund_cnpj"], k)


def monthly_flow_volumes(flows: DataFrame, period: Period | None = None) -> DataFrame:
    """Return total monthly subscriptions and redemptions, unpivoted to ``tipo`` and ``valor``."""
    volume_columns = ["applications", "redemptions"]
    by_month = _select_period(flows, period, *volume_columns).groupBy("month_start")
    totals = by_month.agg(*(money_sum(name).alias(name) for name in volume_columns))
    return totals.unpivot("month_start", volume_columns, "tipo", "valor")


def top_net_flow_months(
    flows: DataFrame, period: Period | None = None, k: int = 12
) -> DataFrame:
    """Return the top ``k`` months by net flow."""
    monthly_flows = (
        _select_period(flows, period, "net_flow_amount")
        .groupBy("month_start")
        .agg(money_sum("net_flow_amount").alias("net_flow_amount"))
        .select(
            "month_start",
            month_label("month_start").alias("mes_ano"),
            "net_flow_amount",
        )
    )
    return top_k(monthly_flows, [F.desc("net_flow_amount"), "month_start"], k)


def fund_table(funds: DataFrame, period: Period | None = None) -> DataFrame:
    """Return all monthly fund rows in the period, ranked by descending net worth."""
    measures = ("net_worth", "monthly_net_flow", "monthly_return", "volatility")
    fund_months = _select_period(funds, period, *_FUND_COLUMNS, *measures)
    return number_rows(fund_months, [F.desc("net_worth"), "fund_cnpj", "month_start"])


def formatted_fund_report(funds: DataFrame, period: Period | None = None) -> DataFrame:
    """Format each fund's monthly net worth, net flow and return as display strings."""
    fund_months = _select_period(
        funds, period, "fund_cnpj", "net_worth", "monthly_net_flow", "monthly_return"
    )
    return fund_months.select(
        "fund_cnpj",
        "month_start",
        format_brl(F.col("net_worth")).alias("net_worth_text"),
        format_brl_compact(F.col("net_worth")).alias("net_worth_short"),
        format_brl(F.col("monthly_net_flow")).alias("net_flow_text"),
        format_brl_compact(F.col("monthly_net_flow")).alias("net_flow_short"),
        format_pct(F.col("monthly_return")).alias("return_text"),
    )


def profile_ranking(profiles: DataFrame) -> DataFrame:
    """Rank investor profiles by subscription volume within each fund type."""
    return rank_profiles(
        select_required(
            profiles, "fund_type", "investor_profile", *_FLOW_COLUMNS, *_COUNT_COLUMNS
        )
    )


def top_cities(cities: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` cities by subscription volume."""
    labelled = select_required(
        cities, "state", "city", *_FLOW_COLUMNS, *_COUNT_COLUMNS
    ).select(
        "state",
        "city",
        city_label("city", "state").alias("cidade_uf"),
        *_FLOW_COLUMNS,
        *_COUNT_COLUMNS,
    )
    return top_k(labelled, [F.desc("applications"), "state", "city"], k)


def macro_panel_series(macro: DataFrame, period: Period | None = None) -> DataFrame:
    """Return the monthly policy rate, fixed-income net flow, inflation and mean fund return."""
    return _select_period(
        macro,
        period,
        "selic_monthly_pct",
        "renda_fixa_net_flow",
        "ipca_monthly_pct",
        "avg_public_fund_return",
    )


def market_index_series(market: DataFrame, period: Period | None = None) -> DataFrame:
    """Return the monthly asset and benchmark indexes, unpivoted to ``indice`` and ``valor``."""
    index_columns = ["asset_index_base_100", "benchmark_index_base_100"]
    return _select_period(market, period, *index_columns).unpivot(
        "month_start", index_columns, "indice", "valor"
    )


def risk_return_ranking(risk_return: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` funds by risk-adjusted compound return."""
    measures = (
        "accumulated_return",
        "avg_daily_volatility",
        "return_risk_ratio",
        "last_net_worth",
    )
    funds = select_required(risk_return, *_FUND_COLUMNS, *measures)
    return top_k(funds, [F.desc("return_risk_ratio"), "fund_cnpj"], k)


def risk_return_scatter(risk_return: DataFrame) -> DataFrame:
    """Validate that the risk mart has the scatter chart's columns and return it unchanged."""
    select_required(
        risk_return, *_FUND_COLUMNS, "accumulated_return", "avg_daily_volatility"
    )
    return risk_return


def _select_period(mart: DataFrame, period: Period | None, *columns: str) -> DataFrame:
    return filter_period(select_required(mart, "month_start", *columns), period)


def _money_kpi(name: str) -> Column:
    return _kpi_struct(name, format_brl_compact(F.col(name)), format_brl(F.col(name)))


def _kpi_struct(name: str, short_text: Column, full_text: Column) -> Column:
    return F.struct(
        F.lit(name).alias("kpi"),
        F.col(name).cast("double").alias("value"),
        short_text.alias("short_text"),
        full_text.alias("full_text"),
    )
