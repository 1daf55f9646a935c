"""Reconciliation of row counts and net flow between the transaction fact and the ledger marts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotista.functions.aggregates import money_sum
from cotista.operators.columns import union_by_name

LEDGER_MARTS = (
    "gold_internal_flows_monthly",
    "gold_investor_profile_fund_type",
    "gold_city_investment",
)
INCLUDED = "included"
_MEASURES = ["transaction_count", "net_flow_amount"]


class ReconciliationError(RuntimeError):
    """Raised when a mart's totals don't match the transactions it should include."""


def compute_mart_outcomes(
    transactions: DataFrame, dates: DataFrame, customers: DataFrame, funds: DataFrame
) -> DataFrame:
    """Aggregate transaction count and net flow by ``mart`` and ``outcome``.

    The outcome is either ``included`` or the first matching exclusion reason.
    """
    match_flag = F.lit(True)
    totals = (
        transactions.join(
            dates.select("date_key", match_flag.alias("date_found")), "date_key", "left"
        )
        .groupBy("customer_id", "fund_key", "date_found")
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("net_flow_amount").alias("net_flow_amount"),
        )
        .join(funds.withColumn("fund_found", match_flag), "fund_key", "left")
        .join(customers.withColumn("customer_found", match_flag), "customer_id", "left")
    )
    outside_calendar = F.when(F.isnull("date_found"), "outside_calendar")
    unknown_fund = F.when(F.isnull("fund_found"), "unknown_fund")
    unknown_customer = F.when(F.isnull("customer_found"), "unknown_customer")
    exclusion_rules = (
        (
            [outside_calendar, unknown_fund],
            F.isnull("fund_name") | F.isnull("fund_type"),
        ),
        (
            [unknown_fund, unknown_customer],
            F.isnull("fund_type") | F.isnull("investor_profile"),
        ),
        ([unknown_customer], F.isnull("state") | F.isnull("city")),
    )
    outcome_columns = [
        F.coalesce(
            *unmatched_reasons, F.when(has_null_label, "null_label"), F.lit(INCLUDED)
        ).alias(mart)
        for mart, (unmatched_reasons, has_null_label) in zip(
            LEDGER_MARTS, exclusion_rules, strict=True
        )
    ]
    classified = totals.select(*_MEASURES, *outcome_columns)
    unpivoted = classified.unpivot(_MEASURES, LEDGER_MARTS, "mart", "outcome")
    return _sum_measures(unpivoted, "mart", "outcome")


def verify_marts(outcomes: DataFrame, marts: Mapping[str, DataFrame]) -> None:
    """Raise :class:`ReconciliationError` unless each mart's totals equal its included outcome."""
    negated_expected = outcomes.filter(F.col("outcome") == INCLUDED).select(
        "mart", *((-F.col(measure)).alias(measure) for measure in _MEASURES)
    )
    actuals = [
        marts[name].select(F.lit(name).alias("mart"), *_MEASURES)
        for name in LEDGER_MARTS
    ]
    differences = _sum_measures(union_by_name([negated_expected, *actuals]), "mart")
    mismatches = differences.filter(
        "transaction_count != 0 OR net_flow_amount != 0"
    ).collect()
    if mismatches:
        raise ReconciliationError(
            "; ".join(
                f"{mart} is off by {row_diff:+d} rows and {net_flow_diff:+} of net flow"
                for mart, row_diff, net_flow_diff in sorted(mismatches)
            )
        )


def _sum_measures(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("transaction_count").alias("transaction_count"),
        money_sum("net_flow_amount").alias("net_flow_amount"),
    )
