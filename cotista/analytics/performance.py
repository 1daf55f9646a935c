"""Performance and risk metrics for public funds.

Inputs have one row per fund and day or month, so the size of each per-fund window partition is
bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotista.functions.aggregates import money_sum, sample_stddev, regression_slope
from cotista.functions.dates import month_index
from cotista.operators.series import previous_month_value
from cotista.runtime import materialize
from cotista.schemas import MONEY

_BISECTION_STEPS = 34
# Largest exponent for which a power of 1.5 times a monetary amount safely fits in a double.
_MAX_EXPONENT = 1500


def benchmark_risk(
    fund_fact: DataFrame,
    market: DataFrame,
    macro: DataFrame,
    benchmark: str,
    min_months: int = 6,
) -> DataFrame:
    """Compute each fund's monthly beta, tracking error, and Sharpe ratio over the policy rate."""
    benchmark_returns = market.filter(F.col("ticker") == benchmark).select(
        "month_start", F.col("monthly_return").alias("benchmark_return")
    )
    risk_free_rates = macro.filter(F.col("selic_monthly_pct") != 0).select(
        "month_start", (F.col("selic_monthly_pct") / 100).alias("risk_free")
    )
    reference_returns = materialize(
        benchmark_returns.dropna().join(risk_free_rates, "month_start")
    )
    fund_return = F.col("monthly_return")
    market_return = F.col("benchmark_return")
    excess_return = fund_return - F.col("risk_free")
    return (
        fund_fact.filter(fund_return.isNotNull())
        .join(reference_returns, "month_start")
        .groupBy("fund_cnpj")
        .agg(
            F.count("*").alias("months_count"),
            regression_slope(fund_return, market_return).alias("beta"),
            sample_stddev(fund_return - market_return).alias("tracking_error"),
            F.try_divide(F.avg(excess_return), sample_stddev(excess_return)).alias(
                "sharpe_ratio"
            ),
        )
        .filter(F.col("months_count") >= min_months)
    )


def max_drawdowns(fund_daily: DataFrame) -> DataFrame:
    """Compute each fund's maximum drawdown, with its peak, trough and recovery dates."""
    price, day = F.col("share_value"), F.col("date")
    fund_window = Window.partitionBy("fund_cnpj")
    running_window = fund_window.orderBy("date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    peak_candidate = F.struct(
        price.alias("high"), -F.unix_date(day), day.alias("peak_date")
    )
    drawdown = F.struct((price / F.col("peak.high") - 1).alias("depth"), day, "peak")
    is_recovered = (day > F.col("worst.date")) & (price >= F.col("worst.peak.high"))
    worst_drawdowns = (
        fund_daily.filter(price > 0)
        .withColumn("peak", F.max(peak_candidate).over(running_window))
        .withColumn("worst", F.min(drawdown).over(fund_window))
        .withColumn("trough", F.col("worst.date"))
        .groupBy("fund_cnpj", "worst.depth", "worst.peak.peak_date", "trough")
        .agg(F.min(F.when(is_recovered, day)).alias("recovery"))
    )
    has_drawdown = F.col("depth") < 0
    return worst_drawdowns.select(
        "fund_cnpj",
        F.col("depth").alias("max_drawdown"),
        F.when(has_drawdown, F.col("peak_date")).alias("peak_date"),
        F.when(has_drawdown, F.col("trough")).alias("trough_date"),
        F.when(has_drawdown, F.col("recovery")).alias("recovery_date"),
    )


def trailing_year_metrics(fund_fact: DataFrame) -> DataFrame:
    """Compute return, volatility and net flow per fund over a rolling 12-calendar-month window.

    Return and volatility require all 12 monthly returns; net flow sums the available months.
    """
    trailing_window = (
        Window.partitionBy("fund_cnpj").orderBy("month_no").rangeBetween(-11, 0)
    )
    month_count = F.count("monthly_return").over(trailing_window)
    growth = F.product(1 + F.col("monthly_return")).over(trailing_window)
    return fund_fact.withColumn("month_no", month_index("month_start")).select(
        "fund_cnpj",
        "month_start",
        month_count.alias("months_count"),
        F.when(month_count == 12, growth - 1).alias("return_12m"),
        F.when(
            month_count == 12, F.stddev_samp("monthly_return").over(trailing_window)
        ).alias("volatility_12m"),
        F.sum("monthly_net_flow")
        .over(trailing_window)
        .cast(MONEY)
        .alias("net_flow_12m"),
    )


def asset_class_monthly_metrics(fund_fact: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute size, net flow, asset-weighted return and concentration per asset class and month.

    Returns are weighted by opening net worth, since that is the capital on which they were earned.
    """
    keys = ["public_fund_class", "month_start"]
    net_worth = F.col("net_worth")
    opening_worth = F.col("opening_worth")
    asset_classes = registry.select("fund_cnpj", "public_fund_class").dropna()
    fund_months = materialize(
        fund_fact.join(asset_classes, "fund_cnpj").select(
            *keys,
            "net_worth",
            "monthly_net_flow",
            "monthly_return",
            previous_month_value("net_worth", "fund_cnpj").alias("opening_worth"),
        )
    )
    weight = F.when(
        (opening_worth > 0) & F.col("monthly_return").isNotNull(),
        opening_worth.cast("double"),
    )
    class_metrics = fund_months.groupBy(*keys).agg(
        F.count("*").alias("fund_count"),
        money_sum(net_worth).alias("net_worth"),
        money_sum("monthly_net_flow").alias("net_flow"),
        (F.sum(weight * F.col("monthly_return")) / F.sum(weight)).alias(
            "weighted_return"
        ),
        F.sum(F.when(net_worth > 0, net_worth)).cast("double").alias("positive_worth"),
    )
    # Spark pushes the row_number limit below the shuffle, so each task emits at most five rows per group.
    size_rank = F.row_number().over(Window.partitionBy(*keys).orderBy(net_worth.desc()))
    top_five_totals = (
        fund_months.filter(net_worth > 0)
        .withColumn("place", size_rank)
        .filter(F.col("place") <= 5)
        .groupBy(*keys)
        .agg(F.sum(net_worth).cast("double").alias("top_five_worth"))
    )
    return (
        class_metrics.join(top_five_totals, keys, "left")
        .withColumn("top_five_share", F.col("top_five_worth") / F.col("positive_worth"))
        .drop("top_five_worth", "positive_worth")
    )


def money_weighted_returns(fund_fact: DataFrame) -> DataFrame:
    """Compute each fund's monthly money-weighted return (internal rate of return).

    This is the rate at which the opening net worth and later flows compound to the closing net
    worth. It is solved by bisection between -50% and +50%, and is null if those bounds don't
    bracket a root.
    """
    month = F.col("month_start")
    funded_month = F.when(F.col("net_worth") > 0, month)
    flow = F.struct(month, F.col("monthly_net_flow").cast("double").alias("amount"))
    fund_histories = (
        fund_fact.groupBy("fund_cnpj")
        .agg(
            F.min(funded_month).alias("first_month"),
            F.max(funded_month).alias("last_month"),
            F.min_by("net_worth", funded_month).alias("opening_net_worth"),
            F.max_by("net_worth", funded_month).alias("closing_net_worth"),
            F.sort_array(F.collect_list(flow)).alias("flows"),
        )
        .filter(F.col("first_month") < F.col("last_month"))
    )

    def build_payment(payment_month: Column, amount: Column) -> Column:
        months_invested = month_index("last_month") - month_index(payment_month)
        return F.struct(
            months_invested.alias("months"), amount.cast("double").alias("amount")
        )

    first_month = F.col("first_month")
    last_month = F.col("last_month")
    period_flows = F.filter(
        "flows", lambda f: (f.month_start > first_month) & (f.month_start <= last_month)
    )
    payments = F.concat(
        F.array(build_payment(first_month, F.col("opening_net_worth"))),
        F.array(build_payment(last_month, -F.col("closing_net_worth"))),
        F.transform(period_flows, lambda f: build_payment(f.month_start, f.amount)),
    )
    return (
        fund_histories.withColumn("payments", payments)
        .withColumn("sign_at_floor", _future_value_sign(F.lit(-0.5)))
        .withColumn("monthly_rate", _solve_rate_by_bisection())
        .drop("flows", "payments", "sign_at_floor")
    )


def _future_value_sign(rate: Column) -> Column:
    """Return the sign of the future value of ``payments`` at ``rate``. The oldest must be first."""
    max_months = F.col("payments")[0]["months"]
    exponent_offset = F.when(
        rate > 0, F.greatest(max_months - _MAX_EXPONENT, F.lit(0))
    ).otherwise(0)
    return F.signum(
        F.aggregate(
            "payments",
            F.lit(0.0),
            lambda acc, payment: acc
            + payment.amount * (1 + rate) ** (payment.months - exponent_offset),
        )
    )


def _solve_rate_by_bisection() -> Column:
    """Bisect from 0, halving the step each time and moving towards the bound of opposite sign."""
    lower_sign = F.col("sign_at_floor")
    steps = F.lit([0.5**exponent for exponent in range(2, _BISECTION_STEPS)])
    rate = F.aggregate(
        steps,
        F.lit(0.0),
        lambda mid, step: mid + step * lower_sign * _future_value_sign(mid),
    )
    return F.when(lower_sign * _future_value_sign(F.lit(0.5)) < 0, rate)
