"""Analytics exposed as named queries over a directory of raw tables.

Queries that accept ``lake_dir`` store sketches or models there, or in a temporary directory if it
is omitted.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotista.analytics import (
    estimates,
    forecast,
    investors,
    macro,
    peers,
    performance,
    profiles,
)
from cotista.analytics.cohorts import cohort_retention
from cotista.analytics.lots import match_lots
from cotista.incremental.fund_days import current_fund_days
from cotista.incremental.transactions import current_transactions
from cotista.plans.queries import flows_by_fund_type, ipca_vs_fund_returns
from cotista.plans.tables import Tables
from cotista.runtime import materialize
from cotista.storage.lake import Lake

log = logging.getLogger(__name__)

FORECAST_START_DATE = date(2026, 1, 1)


def approx_active_investors(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Store monthly sketches per fund type and use them to estimate active investors per period."""
    tables = Tables(spark, raw_dir)
    sketches = estimates.build_investor_sketches(
        tables["silver_internal_transactions"], tables["dim_fund"]
    )
    snapshot = (
        Lake(spark, lake_dir).store("sketches").publish({"investor_sketches": sketches})
    )
    return estimates.estimate_active_investors(snapshot["investor_sketches"])


def approx_amount_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimate transaction amount quantiles per fund type, transaction type and year."""
    tables = Tables(spark, raw_dir)
    return estimates.ticket_size_quantiles(
        tables["internal_transactions"], tables["dim_fund"]
    )


def approx_return_tails(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimate lower-tail percentiles of daily returns per asset class and year."""
    tables = Tables(spark, raw_dir)
    return estimates.return_tail_quantiles(
        tables["silver_cvm_fund_daily"], tables["silver_cvm_registry"]
    )


def selic_flow_correlation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Correlate each fund type's net flow with the Selic rate, at lags of up to three months."""
    rates = Tables(spark, raw_dir)["fact_macro_monthly"]
    return macro.rate_flow_correlation(flows_by_fund_type(spark, raw_dir), rates)


def fund_inflation_sensitivity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute each fund's real return and the correlation of its returns with inflation."""
    return macro.inflation_sensitivity(ipca_vs_fund_returns(spark, raw_dir))


def fund_benchmark_risk(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute each fund's beta, tracking error and Sharpe ratio."""
    tables = Tables(spark, raw_dir)
    return performance.benchmark_risk(
        tables["fact_public_fund_monthly"],
        tables["fact_market_monthly"],
        tables["fact_macro_monthly"],
        tables.settings.benchmark_ticker,
    )


def fund_drawdowns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute each fund's maximum drawdown, using the latest filing for each day."""
    reports = Tables(spark, raw_dir)["bronze_fund_reports"]
    return performance.max_drawdowns(current_fund_days(reports, ["share_value"]))


def rolling_fund_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute trailing twelve-month return, volatility and net flow per fund and month."""
    return performance.trailing_year_metrics(
        Tables(spark, raw_dir)["fact_public_fund_monthly"]
    )


def class_monthly_returns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Aggregate fund metrics by asset class and month."""
    tables = Tables(spark, raw_dir)
    return performance.asset_class_monthly_metrics(
        tables["fact_public_fund_monthly"], tables["silver_cvm_registry"]
    )


def fund_money_weighted_return(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute each fund's monthly money-weighted return, which accounts for cash flow timing."""
    return performance.money_weighted_returns(
        Tables(spark, raw_dir)["fact_public_fund_monthly"]
    )


def customer_positions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute each customer's monthly balance in each product."""
    return investors.customer_positions(Tables(spark, raw_dir)["fact_transactions"])


def investor_cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute retention of monthly investor cohorts, by trading activity and by balance held."""
    tables = Tables(spark, raw_dir)
    return cohort_retention(tables["fact_transactions"], tables.settings.calendar)


def redemption_lot_matching(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Match redemptions to subscription lots in FIFO order and report what remains invested."""
    return match_lots(
        current_transactions(Tables(spark, raw_dir)["internal_transactions"])
    )


def flow_cube(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Aggregate flows and investors by year, fund type, profile and channel, with all subtotals."""
    tables = Tables(spark, raw_dir)
    return investors.flow_cube(
        tables["fact_transactions"],
        tables["dim_customer"],
        tables["silver_internal_accounts"],
        tables["dim_fund"],
    )


def listed_product_units(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute the units bought or sold by each transaction in a listed product."""
    tables = Tables(spark, raw_dir)
    return investors.listed_product_units(
        tables["fact_transactions"],
        tables["silver_internal_funds"],
        tables["market_prices"],
        tables.settings.calendar.end,
    )


def suitability_exposure(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sum each investor profile's yearly subscriptions to products above its risk tolerance."""
    tables = Tables(spark, raw_dir)
    return investors.compute_suitability_exposure(
        tables["fact_transactions"], tables["dim_customer"], tables["dim_fund"]
    )


def lookalike_fund_groups(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Group funds with highly correlated returns, such as a master fund and its feeders."""
    tables = Tables(spark, raw_dir)
    return peers.group_correlated_funds(
        tables["fact_public_fund_monthly"], tables["silver_cvm_registry"]
    )


def fund_risk_clusters(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cluster funds into five peer groups by risk and return."""
    return peers.cluster_funds_by_risk(Tables(spark, raw_dir)["gold_risk_return"])


def investor_profile_model(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Train and save the profile model, report its holdout accuracy, and score every customer."""
    tables = Tables(spark, raw_dir)
    lake = Lake(spark, lake_dir)
    features = materialize(
        profiles.build_customer_features(
            tables["fact_transactions"], tables["dim_customer"], tables["dim_fund"]
        )
    )
    model_dir = lake.new_model_dir("investor_profile")
    profiles.train_profile_model(features, model_dir)
    predictions = profiles.predict_profiles(features, model_dir)
    _log_model_metrics(
        lake,
        "investor_profile_scores",
        model_dir,
        profiles.evaluate_holdout_accuracy(predictions),
    )
    return predictions


def fund_flow_forecast(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    start: date = FORECAST_START_DATE,
) -> DataFrame:
    """Train and save the flow model on months before ``start``, and evaluate it on the rest."""
    lake = Lake(spark, lake_dir)
    fund_fact = Tables(spark, raw_dir)["fact_public_fund_monthly"]
    features = materialize(forecast.build_flow_features(fund_fact))
    model_dir = lake.new_model_dir("fund_flow")
    forecast.train_flow_model(features, start, model_dir)
    holdout = features.filter(
        (F.col("month_start") >= start) & F.col("flow_rate").isNotNull()
    )
    forecasts = forecast.forecast_flows(holdout, model_dir)
    _log_model_metrics(
        lake, "fund_flow_scores", model_dir, forecast.evaluate_forecasts(forecasts)
    )
    return forecasts


def _log_model_metrics(
    lake: Lake, table: str, model_dir: str, metrics: DataFrame
) -> None:
    """Log a model's single row of metrics and append it to ``table`` in the quality store."""
    with lake.quality.transaction() as txn:
        stored_metrics = txn.append(
            table, metrics.withColumn("model_dir", F.lit(model_dir))
        )
    log.info("%s: %s", table, stored_metrics.first().asDict())
