"""Streaming jobs for the ledger's daily exports, which land as Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cotista.functions.dates import in_period, month_start
from cotista.incremental.transactions import ID_RANGE_PARTITION_EXPR
from cotista.operators.flows import aggregate_flows, roll_up_flows, split_flows
from cotista.plans.silver import filter_valid_transactions
from cotista.settings import Period
from cotista.storage.merge import KeyedTable, compact, insert_new, upsert_rows
from cotista.storage.store import TableStore, Transaction
from cotista.streaming.runner import (
    Pace,
    read_raw_stream,
    start_stream,
    create_stateful_session,
)

MONTHLY_FLOWS = KeyedTable(
    "monthly_flows", ["month_start", "fund_key"], "year(month_start)"
)
REDEMPTION_PRESSURE_TABLE = "redemption_pressure"
UNIQUE_TRANSACTIONS = KeyedTable(
    "unique_transactions", ["transaction_id"], ID_RANGE_PARTITION_EXPR
)


def start_monthly_flows(
    store: TableStore,
    landing_dir: str,
    funds: DataFrame,
    calendar: Period,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Start a stream that upserts the monthly flow mart's metrics per month and product."""
    products_df = funds.dropna(subset=["fund_name", "fund_type"]).select(
        "fund_key", "fund_type"
    )
    transactions_df = (
        split_flows(
            _read_transactions_stream(
                create_stateful_session(store.spark, pace), landing_dir, pace
            )
        )
        .filter(in_period(F.col("transaction_date"), calendar))
        .join(products_df, "fund_key")
    )
    group_keys = ["month_start", "fund_key", "fund_type"]
    with_month_df = transactions_df.withColumn(
        "month_start", month_start("transaction_date")
    )
    monthly_df = aggregate_flows(with_month_df, *group_keys).select(
        *group_keys,
        "applications",
        "redemptions",
        "net_flow_amount",
        "transaction_count",
    )

    def upsert_batch(txn: Transaction, updates_df: DataFrame) -> None:
        upsert_rows(txn, MONTHLY_FLOWS, updates_df)

    return start_stream(
        MONTHLY_FLOWS.name, monthly_df, store, upsert_batch, pace, "update"
    )


def start_redemption_pressure(
    store: TableStore, landing_dir: str, pace: Pace = Pace(), days: int = 7
) -> StreamingQuery:
    """Start a stream that flags windows in which a product's redemptions exceed its subscriptions.

    Windows are ``days`` long and slide by one day. The state holds one total per product and day,
    so each transaction is aggregated once rather than once per window. All flags are recomputed
    from these totals after each micro-batch, which retracts any that late data has invalidated.
    """
    transactions_df = split_flows(
        _read_transactions_stream(
            create_stateful_session(store.spark, pace), landing_dir, pace
        )
    )
    daily_df = aggregate_flows(
        transactions_df, "fund_key", F.col("transaction_date").alias("day")
    )

    def overwrite_flags(txn: Transaction, totals_df: DataFrame) -> None:
        window_starts = F.explode(F.sequence(F.date_sub("day", days - 1), "day"))
        windows_df = roll_up_flows(
            totals_df.withColumn("first_day", window_starts),
            "fund_key",
            "first_day",
            F.date_add("first_day", days - 1).alias("last_day"),
        )
        flagged_df = windows_df.filter(F.col("net_flow_amount") < 0).drop(
            "net_flow_amount"
        )
        txn.replace(REDEMPTION_PRESSURE_TABLE, flagged_df)

    return start_stream(
        REDEMPTION_PRESSURE_TABLE, daily_df, store, overwrite_flags, pace, "complete"
    )


def start_unique_transactions(
    store: TableStore, landing_dir: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a stream that deduplicates transactions by ID, keeping the first one delivered.

    Exports must land in date order. A duplicate can arrive arbitrarily late, so IDs can never be
    evicted. Batches are deduplicated against the output table, which keeps the IDs out of the
    executors' state stores. Small files are compacted periodically, without changing any rows.
    """
    transactions_df = _read_transactions_stream(store.spark, landing_dir, pace)
    leading_cols = ["transaction_id", "export_date"]
    transactions_df = transactions_df.select(
        *leading_cols, *transactions_df.drop(*leading_cols).columns
    )

    def append_new_rows(txn: Transaction, batch_df: DataFrame) -> None:
        insert_new(txn, UNIQUE_TRANSACTIONS, batch_df, order=["export_date"])
        compact(txn, UNIQUE_TRANSACTIONS)

    return start_stream(
        UNIQUE_TRANSACTIONS.name, transactions_df, store, append_new_rows, pace
    )


def _read_transactions_stream(
    spark: SparkSession, landing_dir: str, pace: Pace
) -> DataFrame:
    return filter_valid_transactions(
        read_raw_stream(spark, "internal_transactions", landing_dir, pace)
    )
