"""Latest record per fund and date. A restatement replaces the entire earlier filing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from cotista.operators.dedupe import keep_latest_row
from cotista.plans.silver import filter_valid_reports
from cotista.schemas import FILING_MEASURES
from cotista.sources.filings import get_arrival_order_columns
from cotista.storage.merge import KeyedTable, compact, upsert
from cotista.storage.store import TableStore, Transaction

FUND_DAYS = KeyedTable(
    "current_fund_days", ["fund_cnpj", "date"], "year(date) * 100 + month(date)"
)


def current_fund_days(
    reports: DataFrame, measures: Iterable[str] = FILING_MEASURES
) -> DataFrame:
    """Deduplicate typed reports in one pass, with the same result as merging them all.

    Deduplication selects whole rows, which prevents column pruning, so pass only the ``measures``
    you need.
    """
    return keep_latest_row(
        _select_valid_filings(reports, measures),
        FUND_DAYS.key,
        get_arrival_order_columns(reports),
    )


def merge_fund_days(store: TableStore, reports: DataFrame) -> None:
    """Merge a batch of typed reports, rejecting those without a fund ID or a valid date."""
    with store.transaction() as txn:
        upsert_fund_days(txn, reports)


def upsert_fund_days(txn: Transaction, reports: DataFrame) -> None:
    """Upsert a batch of typed reports within an existing transaction.

    A table accepts either unpacked reports or reports from landed files, but not both.
    """
    upsert(
        txn,
        FUND_DAYS,
        _select_valid_filings(reports, FILING_MEASURES),
        *get_arrival_order_columns(reports),
    )
    compact(txn, FUND_DAYS)


def _select_valid_filings(reports: DataFrame, measures: Iterable[str]) -> DataFrame:
    columns = (
        *FUND_DAYS.key,
        *get_arrival_order_columns(reports),
        "source_month",
        *measures,
    )
    return filter_valid_reports(reports).select(*columns)
