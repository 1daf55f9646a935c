"""FIFO lot matching of redemptions to subscriptions.

Instead of iterating over a queue, each holding's subscriptions are mapped to consecutive ranges of
cumulative amount, as are the covered parts of its redemptions. A match is an overlap between two
such ranges. This needs only running totals, which can be computed in parallel even when the ledger
is heavily skewed towards one customer.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotista.functions.dates import date_from_key
from cotista.operators.columns import union_by_name
from cotista.operators.series import with_preceding_aggregates
from cotista.operators.skew import find_hot_keys
from cotista.runtime import get_core_count, materialize, write_and_count
from cotista.schemas import MONEY
from cotista.settings import REDEMPTION, SUBSCRIPTION

_HOLDING_KEYS = ["customer_id", "fund_key"]
# Each task buffers its transactions in two sorts at once: by time and by cumulative amount.
_MOVES_PER_TASK = 100_000


def match_lots(transactions: DataFrame) -> DataFrame:
    """Return one row per match, remaining subscription balance and uncovered redemption amount.

    ``transactions`` must have one row per id. Within a customer and product, transactions are
    ordered by date and id, and a redemption is never matched to a later subscription.
    """
    txn_type = F.col("transaction_type")
    valid_txns = transactions.filter("customer_id IS NOT NULL AND amount > 0")
    eligible_txns = valid_txns.filter(txn_type.isin(SUBSCRIPTION, REDEMPTION)).select(
        *_HOLDING_KEYS,
        date_from_key(F.col("date_key")).alias("date"),
        F.col("transaction_id").alias("id"),
        (txn_type == SUBSCRIPTION).alias("pays_in"),
        "amount",
    )
    txns, row_count = write_and_count(eligible_txns, materialize)
    hot_keys = find_hot_keys(txns, "customer_id")
    is_hot = F.col("customer_id").isin(*hot_keys)
    num_partitions = max(
        get_core_count(txns.sparkSession), math.ceil(row_count / _MOVES_PER_TASK)
    )
    splits = [(txns.filter(~is_hot).repartition(num_partitions, *_HOLDING_KEYS), False)]
    if hot_keys:
        # The skew-handling path scans its input twice, so materialize the hot-key rows first.
        splits.append((materialize(txns.filter(is_hot)), True))
    return (
        union_by_name(
            _overlaps(_with_cumulative_ranges(df, spread), spread)
            for df, spread in splits
        )
        .filter("amount > 0")
        .withColumn("holding_days", F.datediff("redemption_date", "subscription_date"))
    )


def _with_cumulative_ranges(transactions: DataFrame, spread: bool) -> DataFrame:
    """Add the ``start`` and ``end`` of each transaction's cumulative amount range in its holding."""
    inflow = F.expr("IF(pays_in, amount, 0)")
    outflow = F.expr("IF(pays_in, 0, amount)")
    running_sums = {"paid": (F.sum, inflow), "asked": (F.sum, outflow)}
    prior_inflow = F.zeroifnull("paid")
    prior_outflow = F.zeroifnull("asked")
    # The total uncovered amount is the running maximum of cumulative redemptions minus subscriptions.
    max_shortfall = {"ahead": (F.max, prior_outflow + outflow - prior_inflow - inflow)}
    with_totals = with_preceding_aggregates(
        transactions,
        _HOLDING_KEYS,
        ["date", "id"],
        running_sums,
        spread,
        then=max_shortfall,
    )
    prior_covered = prior_outflow - F.greatest("ahead", F.lit(0))
    start = F.when(F.col("pays_in"), prior_inflow).otherwise(prior_covered)
    end = F.least(start + F.col("amount"), prior_inflow + inflow)
    return with_totals.select(
        *transactions.columns, start.alias("start"), end.alias("end")
    )


def _overlaps(ranges: DataFrame, spread: bool) -> DataFrame:
    """Split each holding's ranges into segments, and emit the uncovered part of each redemption.

    Segment boundaries are 0 and the end of every range. The segment after a boundary is assigned to
    the subscription and the redemption that end next. If no redemption ends later, the segment is a
    remaining subscription balance.
    """
    start = F.col("start")
    end = F.col("end")
    is_subscription = F.col("pays_in")
    boundary_values = F.when(
        is_subscription & (start == 0), F.array(start, end)
    ).otherwise(F.array(end))
    boundaries = ranges.select(
        *_HOLDING_KEYS,
        "id",
        "date",
        "pays_in",
        (start < end).alias("on_line"),
        (F.col("amount") - (end - start)).cast(MONEY).alias("uncovered"),
        F.explode(boundary_values).alias("cut"),
    )
    # In descending order, the rows preceding a boundary are the ranges that end after it.
    negated = boundaries.withColumn("minus_cut", -F.col("cut")).drop("cut")
    boundary = -F.col("minus_cut")
    is_nonempty = F.col("on_line")
    range_end = F.struct(boundary.alias("end"), "id", "date")
    next_range_aggs = {
        "lot": (F.min, F.when(is_subscription, range_end)),
        "payout": (F.min, F.when(~is_subscription & is_nonempty, range_end)),
    }
    matched = with_preceding_aggregates(
        negated, _HOLDING_KEYS, ["minus_cut"], next_range_aggs, spread
    )
    segment_amount = F.when(
        is_nonempty, F.least("lot.end", "payout.end") - boundary
    ).cast(MONEY)
    return matched.withColumn("piece", segment_amount).selectExpr(
        *_HOLDING_KEYS,
        """stack(
            2,
            lot.id, payout.id, lot.date, payout.date, piece,
            NULL, id, NULL, date, uncovered
        ) AS (subscription_id, redemption_id, subscription_date, redemption_date, amount)""",
    )
