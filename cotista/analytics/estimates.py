"""Approximate distinct counts and quantiles, using sketches whose size is independent of group size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotista.functions.dates import month_start
from cotista.functions.parsing import parse_date, parse_money
from cotista.operators.columns import with_column_no_pushdown
from cotista.operators.joins import lookup_join
from cotista.runtime import materialize
from cotista.schemas import MONEY
from cotista.settings import REDEMPTION, SUBSCRIPTION

# HyperLogLog with 2**14 registers: 16 KB per sketch, and a standard error of 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# A double preserves cent precision for amount strings of up to this many characters.
_EXACT_DIGITS = 13


def build_investor_sketches(transactions: DataFrame, funds: DataFrame) -> DataFrame:
    """Count cleaned transactions and build an HLL sketch of customers per fund type and month."""
    return (
        transactions.filter(F.col("customer_id").isNotNull())
        .join(_fund_types(funds), "fund_key")
        .groupBy("fund_type", month_start("transaction_date").alias("month_start"))
        .agg(
            F.count("*").alias("transaction_count"),
            F.hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("investors"),
        )
    )


def estimate_active_investors(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate investors per fund type and ``period`` (month, year or ``all``)."""
    periods = F.array(
        F.date_format("month_start", "yyyy-MM"),
        F.date_format("month_start", "yyyy"),
        F.lit("all"),
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("fund_type", "period")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            F.hll_sketch_estimate(F.hll_union_agg("investors")).alias(
                "investor_estimate"
            ),
        )
    )


def ticket_size_quantiles(ledger: DataFrame, funds: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts per fund type, transaction type and year.

    Reads the raw ledger because the silver layer can't distinguish an invalid amount from a true 0.
    """
    keys = ["fund_type", "transaction_type", "year"]
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = _approx_quantiles(
        _prepare_ticket_amounts(ledger, funds),
        keys,
        "size",
        "transaction_count",
        quantiles,
    )
    long_amounts = _prepare_ticket_amounts(
        ledger.filter(F.length("amount") > _EXACT_DIGITS), funds
    )
    return _restore_decimal_amounts(
        materialize(estimates), long_amounts, keys, list(quantiles)
    )


def return_tail_quantiles(fund_daily: DataFrame, registry: DataFrame) -> DataFrame:
    """Estimate historical value at risk (low daily return percentiles) per asset class and year."""
    returns = fund_daily.select(
        "fund_cnpj", F.year("date").alias("year"), "daily_return"
    )
    asset_classes = registry.select("fund_cnpj", "public_fund_class")
    return _approx_quantiles(
        lookup_join(returns, {"fund_cnpj": asset_classes}).dropna(),
        ["public_fund_class", "year"],
        "daily_return",
        "return_count",
        {"p01": 0.01, "p05": 0.05, "p50": 0.5},
    )


def _prepare_ticket_amounts(ledger: DataFrame, funds: DataFrame) -> DataFrame:
    transactions = ledger.filter(
        F.col("transaction_type").isin(SUBSCRIPTION, REDEMPTION)
    )
    parsed = with_column_no_pushdown(
        transactions, "year", F.year(parse_date(F.col("transaction_date")))
    )
    parsed = with_column_no_pushdown(parsed, "amount", parse_money(F.col("amount")))
    tickets = parsed.dropna(subset=["year", "amount"]).join(
        _fund_types(funds), "fund_key"
    )
    return tickets.withColumn("size", F.col("amount").cast("double"))


def _approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    estimates = F.percentile_approx(
        value_col, list(quantiles.values()), QUANTILE_ACCURACY
    )
    aggregated = df.groupBy(*keys).agg(
        F.count("*").alias(count_col), estimates.alias("estimates")
    )
    quantile_exprs = {name: F.col("estimates")[i] for i, name in enumerate(quantiles)}
    return aggregated.withColumns(quantile_exprs).drop("estimates")


def _restore_decimal_amounts(
    estimates: DataFrame, tickets: DataFrame, keys: list[str], quantile_cols: list[str]
) -> DataFrame:
    """Cast quantile estimates back to the money type.

    Very large amounts lose cent precision as doubles, so they are looked up in ``tickets`` instead.
    """
    cast_amounts = {name: F.col(name).try_cast(MONEY) for name in quantile_cols}

    def find_exact_amount(name: str) -> Column:
        return F.min(F.when(F.col("size") == F.col(name), F.col("amount"))).alias(
            f"_{name}"
        )

    exact_amounts = (
        tickets.join(estimates, keys)
        .groupBy(*keys)
        .agg(*map(find_exact_amount, quantile_cols))
    )
    restored = {
        name: F.coalesce(f"_{name}", amount) for name, amount in cast_amounts.items()
    }
    return (
        estimates.join(exact_amounts, keys, "left")
        .withColumns(restored)
        .select(*estimates.columns)
    )


def _fund_types(funds: DataFrame) -> DataFrame:
    return funds.select("fund_key", "fund_type").dropna()
