"""Latest record per transaction. Later exports overwrite earlier ones; replays are idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cotista.functions.dates import date_key
from cotista.operators.dedupe import keep_latest_row
from cotista.operators.flows import split_flows
from cotista.plans.silver import filter_valid_transactions
from cotista.storage.merge import KeyedTable, compact, upsert
from cotista.storage.store import TableStore

# Partition by ID because a correction can move a transaction to another month. An export contains
# mostly recent IDs, so range partitioning keeps the number of partitions it touches small.
# Each range spans about four million IDs (roughly one file), regardless of table size. Partition
# numbers wrap around after a trillion IDs, which bounds the partition count even for sparse IDs.
ID_RANGE_PARTITION_EXPR = "pmod(shiftright(transaction_id, 22), 262144)"

TRANSACTIONS = KeyedTable(
    "current_transactions", ["transaction_id"], ID_RANGE_PARTITION_EXPR
)


def current_transactions(exports: DataFrame) -> DataFrame:
    """Deduplicate raw ledger rows in one pass, with the same result as merging them all."""
    return keep_latest_row(
        _to_transaction_versions(exports), TRANSACTIONS.key, ["export_date"]
    )


def merge_transactions(store: TableStore, export: DataFrame) -> None:
    """Upsert raw ledger rows. Rows without a date or product are rejected and overwrite nothing."""
    with store.transaction() as txn:
        upsert(txn, TRANSACTIONS, _to_transaction_versions(export), "export_date")
        compact(txn, TRANSACTIONS)


def _to_transaction_versions(export: DataFrame) -> DataFrame:
    return split_flows(filter_valid_transactions(export)).select(
        "transaction_id",
        "export_date",
        date_key("transaction_date").alias("date_key"),
        "customer_id",
        "account_id",
        "fund_key",
        "transaction_type",
        "amount",
        "net_flow_amount",
    )
