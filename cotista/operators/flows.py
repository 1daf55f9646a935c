"""Subscription and redemption flows and their aggregations.

Marts pre-aggregate the transaction fact by its foreign keys before joining the dimensions. This
avoids join skew: a customer with a third of all rows is reduced to one row before the join to the
customer dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotista.functions.aggregates import money_sum
from cotista.schemas import MONEY
from cotista.settings import REDEMPTION, SUBSCRIPTION


def split_flows(transactions: DataFrame) -> DataFrame:
    """Split ``amount`` into application, redemption and net flow columns; other types give 0."""

    def amount_for_type(transaction_type: str) -> Column:
        return F.when(
            F.col("transaction_type") == transaction_type, F.col("amount")
        ).otherwise(0)

    return transactions.withColumns(
        {
            "application_amount": amount_for_type(SUBSCRIPTION),
            "redemption_amount": amount_for_type(REDEMPTION),
        }
    ).withColumn("net_flow_amount", net_flow("application_amount", "redemption_amount"))


def net_flow(applications: Column | str, redemptions: Column | str) -> Column:
    """Return subscriptions minus redemptions, treating nulls as 0."""
    return (
        F.coalesce(applications, F.lit(0)) - F.coalesce(redemptions, F.lit(0))
    ).cast(MONEY)


def aggregate_flows(transactions: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate :func:`split_flows` output into applications, redemptions, net flow and a count."""
    totals = transactions.groupBy(*keys).agg(
        money_sum("application_amount").alias("applications"),
        money_sum("redemption_amount").alias("redemptions"),
        F.count("*").alias("transaction_count"),
    )
    return totals.withColumn("net_flow_amount", net_flow("applications", "redemptions"))


def roll_up_flows(
    totals: DataFrame, *keys: Column | str, **measures: Column
) -> DataFrame:
    """Roll up :func:`aggregate_flows` output to a coarser grain, with optional extra measures."""
    rolled_up = totals.groupBy(*keys).agg(
        money_sum("applications").alias("applications"),
        money_sum("redemptions").alias("redemptions"),
        F.sum("transaction_count").alias("transaction_count"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return rolled_up.withColumn(
        "net_flow_amount", net_flow("applications", "redemptions")
    )
