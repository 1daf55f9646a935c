"""Incremental updates of the monthly fund mart from new, late-arriving and restated daily reports.

A new row affects its own month, the next row's return and all later index values of its fund, but
nothing earlier. An update therefore reads daily rows only for the affected funds, starting at each
fund's earliest affected month. The opening price for that month is read from the mart.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotista.functions.aggregates import last_non_null
from cotista.functions.dates import month_start
from cotista.operators.columns import conform_to_schema, empty_table, union_by_name
from cotista.operators.joins import lookup_join
from cotista.plans import marts, silver, star
from cotista.runtime import materialize, scratch_scope
from cotista.schemas import MARTS, TableSchema
from cotista.sources.filings import get_arrival_order_columns
from cotista.storage.merge import KeyedTable, compact, insert_new, upsert_rows
from cotista.storage.store import Snapshot, TableStore, Transaction

# Reports are immutable, so the arrival-order key determines a report's date and thus its partition.
FUND_REPORTS = KeyedTable(
    "fund_reports", ["report_seq"], "year(date) * 100 + month(date)"
)
FUND_MONTHS = KeyedTable(
    "fund_months", ["fund_cnpj", "month_start"], "year(month_start)"
)
APPLIED_FILES = "applied_files"

_MART = MARTS["gold_public_funds_monthly"]
_STORED_MONTH_SCHEMA = TableSchema(
    _MART.columns | {"closing_price": "double"}, _MART.key
)


@scratch_scope()
def update_fund_mart(
    store: TableStore, reports: DataFrame, registry: DataFrame
) -> list[date]:
    """Apply the unprocessed monthly files in the typed ``reports`` and return their months.

    A file is identified by its month and a fingerprint of its reports, so a file that has grown is
    reprocessed and only its new reports are inserted. The daily rows, the mart and the list of
    applied files are updated in one commit.

    Fund names are looked up only for affected funds, so rebuild the mart if the registry changes.
    """
    with store.transaction() as txn:
        applied_files = txn.notes.get(APPLIED_FILES, [])
        new_files = {
            file_id: month
            for file_id, month in _files(reports).items()
            if file_id not in applied_files
        }
        if new_files or FUND_MONTHS.name not in txn:
            incoming_reports = silver.filter_valid_reports(
                reports.filter(_file_month().isin([*new_files.values()]))
            )
            reports_table = replace(
                FUND_REPORTS, key=get_arrival_order_columns(reports)
            )
            recompute_months(
                txn,
                reports_table,
                insert_new(txn, reports_table, incoming_reports, ["date"]),
                registry,
            )
            compact(txn, FUND_REPORTS)
            txn.notes[APPLIED_FILES] = sorted([*applied_files, *new_files])
    return sorted(new_files.values())


def read_fund_mart(store: TableStore) -> DataFrame:
    """Read the mart as of the last committed update."""
    return conform_to_schema(store.read(FUND_MONTHS.name), _MART)


def recompute_months(
    txn: Transaction,
    daily_table: KeyedTable,
    changed_rows: DataFrame,
    registry: DataFrame,
) -> None:
    """Update the mart for ``changed_rows`` of ``daily_table``, a month-partitioned report table."""
    upsert_rows(
        txn, FUND_MONTHS, _recompute_mart_rows(txn, daily_table, changed_rows, registry)
    )


def _file_month() -> Column:
    """Return the source month. Files with no month in their name count as one January 1970 file."""
    return F.coalesce("source_month", F.lit(date(1970, 1, 1)))


def _files(reports: DataFrame) -> dict[str, date]:
    """Return each file's month, keyed by an ID built from its month, row count and fingerprint."""
    fingerprint = F.sum(
        F.xxhash64(*get_arrival_order_columns(reports)).cast("decimal(20,0)")
    )
    file_stats = reports.groupBy(_file_month()).agg(F.count("*"), fingerprint).collect()
    return {
        f"{month}/{row_count}/{digest}": month
        for month, row_count, digest in file_stats
    }


def _recompute_mart_rows(
    snapshot: Snapshot,
    daily_table: KeyedTable,
    changed_rows: DataFrame,
    registry: DataFrame,
) -> DataFrame:
    """Recompute mart rows for each changed fund with a valid name, from its first affected month."""
    affected_funds = materialize(
        changed_rows.groupBy("fund_cnpj")
        .agg(month_start(F.min("date")).alias("from_month"))
        .join(star.select_named_funds(registry), "fund_cnpj")
    )
    is_affected = F.col("month_start") >= F.col("from_month")
    mart = snapshot.get(
        FUND_MONTHS.name, empty_table(snapshot.spark, _STORED_MONTH_SCHEMA)
    )
    unchanged_months = (
        mart.drop("public_fund_name")
        .join(affected_funds, "fund_cnpj")
        .filter(~is_affected)
    )

    daily_rows = union_by_name(
        [
            _read_affected_days(snapshot, daily_table, affected_funds),
            _opening_prices(unchanged_months),
        ]
    )
    recomputed_months = (
        star.aggregate_fund_months(silver.fund_days(daily_rows))
        .join(affected_funds, "fund_cnpj")
        .filter(is_affected)
    )
    indexed_months = marts.with_return_index(
        union_by_name([recomputed_months, unchanged_months])
    )
    return conform_to_schema(indexed_months.filter(is_affected), _STORED_MONTH_SCHEMA)


def _read_affected_days(
    snapshot: Snapshot, daily_table: KeyedTable, affected_funds: DataFrame
) -> DataFrame:
    start_partitions = daily_table.partitions_of(
        affected_funds.select(F.col("from_month").alias("date"))
    )
    min_partition = min(start_partitions, default=float("inf"))
    partitions_to_read = [
        partition
        for partition in snapshot.partitions(daily_table.name)
        if partition >= min_partition
    ]
    daily_rows = snapshot.read(daily_table.name, partitions_to_read)
    joined = lookup_join(daily_rows, {"fund_cnpj": affected_funds})
    return joined.filter(F.col("date") >= F.col("from_month")).select(
        *daily_rows.columns
    )


def _opening_prices(unchanged_months: DataFrame) -> DataFrame:
    """Return each fund's last unchanged closing price as a daily row before its affected dates."""
    return unchanged_months.groupBy("fund_cnpj").agg(
        F.max("month_start").alias("date"),
        last_non_null("closing_price", "month_start").alias("share_value"),
    )
