"""Sensitivity of flows and returns to the policy rate and inflation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotista.functions.aggregates import (
    correlation,
    regression_slope,
    has_multiple_values,
)

MIN_PAIRS = 3


def rate_flow_correlation(
    flows: DataFrame, macro: DataFrame, max_lag: int = 3
) -> DataFrame:
    """Correlate monthly net flow with the policy rate, per fund type and lag.

    The ``slope`` is in reais per percentage point. A rate of 0 is treated as missing.
    """
    rates = macro.filter(F.col("selic_monthly_pct") != 0).select(
        F.col("month_start").alias("rate_month"),
        F.col("selic_monthly_pct").alias("rate"),
    )
    rate = F.col("rate")
    flow = F.when(rate.isNotNull(), F.col("net_flow").cast("double"))
    has_enough_data = (F.count(rate) >= MIN_PAIRS) & has_multiple_values(flow)
    return (
        flows.filter(F.col("fund_type").isNotNull())
        .withColumn("lag_months", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
        .withColumn("rate_month", F.add_months("month_start", -F.col("lag_months")))
        .join(rates, "rate_month", "left")
        .groupBy("fund_type", "lag_months")
        .agg(
            F.count(rate).alias("months_count"),
            F.when(has_enough_data, correlation(rate, flow)).alias("correlation"),
            F.when(has_enough_data, regression_slope(flow, rate)).alias("slope"),
        )
    )


def inflation_sensitivity(returns_and_inflation: DataFrame) -> DataFrame:
    """Compute each fund's real return and the correlation of its returns with inflation."""
    fund_return = F.col("monthly_return")
    inflation = F.col("ipca_monthly_pct") / 100
    return (
        returns_and_inflation.filter(fund_return.isNotNull() & inflation.isNotNull())
        .groupBy("fund_cnpj")
        .agg(
            F.count("*").alias("months_count"),
            F.count_if(fund_return > inflation).alias("months_above_inflation"),
            (
                F.try_divide(F.product(1 + fund_return), F.product(1 + inflation)) - 1
            ).alias("real_return"),
            F.when(
                F.count("*") >= MIN_PAIRS, correlation(fund_return, inflation)
            ).alias("correlation"),
        )
    )
