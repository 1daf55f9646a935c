"""Monthly cohort retention analysis of investors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cotista.functions.aggregates import money_sum
from cotista.functions.dates import date_from_key, month_index, month_start
from cotista.runtime import materialize
from cotista.settings import SUBSCRIPTION, Period

_COHORT_MONTH_KEYS = ["cohort_month", "month_start"]


def cohort_retention(fact: DataFrame, period: Period) -> DataFrame:
    """Compute active investors, retained investors and net flow per cohort and month in ``period``.

    A customer's cohort is the month of their first subscription with a positive amount. Retention
    is a running sum over the months in which they trade: +1 when their balance becomes positive and
    -1 when it stops being positive.
    """
    activity = materialize(_monthly_customer_activity(fact))
    start = F.greatest("cohort_month", month_start(F.lit(period.start)))
    end = F.lit(period.end)
    month_spine = activity.filter(
        (F.col("month_start") == F.col("cohort_month")) & (start <= end)
    ).select(
        "cohort_month",
        F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias(
            "month_start"
        ),
        F.col("active_investors").alias("cohort_size"),
    )
    retained = F.sum("turned").over(
        Window.partitionBy("cohort_month").orderBy("month_start")
    )
    cohort_months = (
        month_spine.join(activity, _COHORT_MONTH_KEYS, "full")
        .fillna(0)
        .withColumn("retained_investors", retained)
    )
    return cohort_months.filter("cohort_size > 0").select(
        *_COHORT_MONTH_KEYS,
        (month_index("month_start") - month_index("cohort_month")).alias(
            "months_since"
        ),
        "cohort_size",
        "active_investors",
        "net_flow_amount",
        "retained_investors",
        (F.col("retained_investors") / F.col("cohort_size")).alias("retention_rate"),
    )


def _monthly_customer_activity(fact: DataFrame) -> DataFrame:
    """Aggregate active investors, net flow and the change in retention per cohort and month.

    Transactions are pre-aggregated, so even the most active customer's window partition has only
    one row per month.
    """
    is_subscription = (F.col("transaction_type") == SUBSCRIPTION) & (
        F.col("amount") > 0
    )
    customer_months = (
        fact.filter(F.col("customer_id").isNotNull())
        .groupBy(
            "customer_id",
            month_start(date_from_key(F.col("date_key"))).alias("month_start"),
        )
        .agg(
            F.sum("net_flow_amount").alias("flow"),
            F.bool_or(is_subscription).alias("subscribed"),
        )
    )
    customer_window = Window.partitionBy("customer_id")
    cohort = F.min(F.when(F.col("subscribed"), F.col("month_start"))).over(
        customer_window
    )
    balance = F.sum("flow").over(customer_window.orderBy("month_start"))
    retention_delta = (balance > 0).cast("int") - (balance - F.col("flow") > 0).cast(
        "int"
    )
    return (
        customer_months.withColumns({"cohort_month": cohort, "turned": retention_delta})
        .filter(F.col("cohort_month").isNotNull())
        .groupBy(*_COHORT_MONTH_KEYS)
        .agg(
            F.count("*").alias("active_investors"),
            money_sum("flow").alias("net_flow_amount"),
            F.sum("turned").alias("turned"),
        )
    )
