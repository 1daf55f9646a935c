"""Tests for single-pass FIFO lot matching, checked against a queue-based reference."""

from __future__ import annotations

import random
import re
from collections import defaultdict, deque
from datetime import date
from decimal import Decimal

import pytest

from cotista.analytics import lots
from cotista.operators import series
from cotista.operators.skew import HOT_KEY_ROWS_CONF
from cotista.runtime import get_core_count
from cotista.settings import REDEMPTION, SUBSCRIPTION
from tests.support import assert_same_rows, create_df, get_physical_plan


def make_transaction(
    txn_id: int, kind: str | None = SUBSCRIPTION, amount: str | None = "1", **overrides
) -> dict:
    return {
        "transaction_id": txn_id,
        "customer_id": 1,
        "fund_key": "RF",
        "date_key": 20240101,
        "transaction_type": kind,
        "amount": amount and Decimal(amount),
        **overrides,
    }


def generate_edge_case_transactions() -> list[dict]:
    """Generate synthetic transactions with ties, nulls, duplicates and huge amounts; half belong to customer 1."""
    choice = random.Random(0).choice
    transactions = [
        make_transaction(
            txn_id,
            choice([SUBSCRIPTION, REDEMPTION] * 8 + ["Other", None]),
            choice(
                ["1", "2", "3", "0.50"] * 5 + ["0", "-1", None, "999999999999999999.99"]
            ),
            customer_id=choice([1] * 20 + [None, *range(2, 21)]),
            fund_key=choice(["RF", "rf", None]),
            date_key=choice([None, *range(20240101, 20240110)]),
        )
        for txn_id in range(600)
    ]
    return transactions + transactions[::20]


def reference_fifo_match(transactions: list[dict]) -> list[tuple]:
    def make_row(holding, lot, redemption, amount):
        ids = [side.get("transaction_id") for side in (lot, redemption)]
        date_keys = [side.get("date_key") for side in (lot, redemption)]
        dates = [key and date(2024, 1, key % 100) for key in date_keys]
        return (
            *holding,
            *ids,
            *dates,
            amount,
            (dates[1] - dates[0]).days if all(dates) else None,
        )

    queues, rows = defaultdict(deque), []
    for txn in sorted(
        transactions, key=lambda txn: (txn["date_key"] or 0, txn["transaction_id"])
    ):
        holding, remaining = (txn["customer_id"], txn["fund_key"]), txn["amount"] or 0
        if holding[0] is None or remaining <= 0:
            continue
        queue = queues[holding]
        if txn["transaction_type"] == SUBSCRIPTION:
            queue.append(dict(txn))
        elif txn["transaction_type"] == REDEMPTION:
            while remaining and queue:
                matched_amount = min(remaining, queue[0]["amount"])
                rows.append(make_row(holding, queue[0], txn, matched_amount))
                remaining -= matched_amount
                queue[0]["amount"] -= matched_amount
                if not queue[0]["amount"]:
                    queue.popleft()
            if remaining:
                rows.append(make_row(holding, {}, txn, remaining))
    return rows + [
        make_row(key, lot, {}, lot["amount"]) for key in queues for lot in queues[key]
    ]


@pytest.mark.parametrize(
    "hot_rows", [1, 100, 10_000], ids=["all hot", "one hot", "none hot"]
)
def test_edge_case_transactions_match_fifo_reference(
    spark, spread_out, configure, hot_rows
):
    configure({HOT_KEY_ROWS_CONF: str(hot_rows)})
    matches_df = lots.match_lots(
        create_df(spark, "fact_transactions", generate_edge_case_transactions())
    )
    assert_same_rows(
        matches_df.collect(), reference_fifo_match(generate_edge_case_transactions())
    )


@pytest.mark.parametrize("moves", [[], [make_transaction(1, customer_id=None)]])
def test_returns_no_rows_without_valid_transactions(spark, moves):
    assert lots.match_lots(create_df(spark, "fact_transactions", moves)).isEmpty()


def test_matches_open_lots_and_unmatched_redemptions_share_one_scan_and_shuffle(spark):
    plan = get_physical_plan(
        lots.match_lots(
            create_df(spark, "fact_transactions", generate_edge_case_transactions())
        )
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_hot_customer_is_sliced_once_per_sort_order(spark, spread_out, monkeypatch):
    sort_orders = []
    original_sorted_slices = series.sorted_slices

    def spy_sorted_slices(df, order):
        sort_orders.append(tuple(order))
        return original_sorted_slices(df, order)

    monkeypatch.setattr(series, "sorted_slices", spy_sorted_slices)
    lots.match_lots(
        create_df(
            spark,
            "fact_transactions",
            [make_transaction(txn_id) for txn_id in range(20)],
        )
    )
    assert len(sort_orders) == len(set(sort_orders)) == 2


def test_partition_count_scales_with_transaction_count(spark, monkeypatch):
    monkeypatch.setattr(lots, "_MOVES_PER_TASK", 5, raising=False)
    num_partitions = 2 * get_core_count(spark)
    transactions = [
        make_transaction(n, customer_id=n) for n in range(5 * num_partitions)
    ]
    plan = get_physical_plan(
        lots.match_lots(create_df(spark, "fact_transactions", transactions))
    )
    assert re.search(rf"fund_key#\d+, {num_partitions}\), REPARTITION_BY_NUM", plan)
