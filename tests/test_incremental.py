from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from cotista.incremental import fund_days, fund_mart, transactions, versions
from cotista.plans.tables import Tables
from tests.support import (
    PRODUCT,
    assert_same_rows,
    create_df,
    make_transaction,
    make_registry_rows,
    report,
    collect_sorted_rows,
    build_tables,
)


def test_merge_fund_days_is_independent_of_batch_boundaries(
    spark, lake, messy_dir, failing_commits
):
    reports_df = Tables(spark, messy_dir)["bronze_fund_reports"]
    store = lake.store("days")
    batches = [
        reports_df.filter(F.pmod(F.hash("report_seq"), F.lit(3)) == n) for n in range(3)
    ]
    fund_days.merge_fund_days(store, batches[2])
    with failing_commits():
        fund_days.merge_fund_days(store, batches[0])
    table = fund_days.FUND_DAYS.name
    assert collect_sorted_rows(store.read(table)) == collect_sorted_rows(
        fund_days.current_fund_days(batches[2])
    )
    for batch_df in batches:
        fund_days.merge_fund_days(store, batch_df)
    assert collect_sorted_rows(store.read(table)) == collect_sorted_rows(
        fund_days.current_fund_days(reports_df)
    )


def test_merge_transactions_upserts_valid_corrections_and_ignores_invalid_ones(
    spark, lake
):
    original_date = date(2024, 1, 11)
    correction_date = date(2024, 6, 1)
    originals = [
        make_transaction(n, export_date=original_date) for n in (1, 1, 2, 2**62)
    ]
    corrections = [
        make_transaction(1, "2024-03-05", "7", export_date=correction_date),
        make_transaction(2, "s/d", export_date=correction_date),
    ]
    store = lake.store("transactions")
    for batch in (originals, corrections, originals):
        transactions.merge_transactions(
            store, create_df(spark, "internal_transactions", batch)
        )
    current_df = store.read(transactions.TRANSACTIONS.name)
    assert collect_sorted_rows(
        current_df, "transaction_id", "date_key", "net_flow_amount"
    ) == [
        (1, 20240305, 7),
        (2, 20240110, 10),
        (2**62, 20240110, 10),
    ]
    assert store.latest_version() == 2


def test_incremental_mart_update_matches_full_rebuild(
    spark, lake, messy_dir, failing_commits
):
    tables = Tables(spark, messy_dir)
    store = lake.store("mart")
    reports_df = tables["bronze_fund_reports"]
    registry_df = tables["silver_cvm_registry"]
    is_recent = F.col("date") >= date(2026, 3, 10)
    partial_reports_df = reports_df.filter(~is_recent | (F.col("report_seq") > 0))
    assert fund_mart.update_fund_mart(store, partial_reports_df, registry_df)
    with failing_commits():
        fund_mart.update_fund_mart(store, reports_df, registry_df)
    assert fund_mart.update_fund_mart(store, reports_df, registry_df)
    assert not fund_mart.update_fund_mart(store, reports_df, registry_df)
    rebuilt_df = tables["gold_public_funds_monthly"]
    assert_same_rows(fund_mart.read_fund_mart(store).collect(), rebuilt_df.collect())


def test_late_arriving_report_updates_later_months_without_rewriting_earlier_years(
    spark, lake
):
    store = lake.store("mart")

    def update_mart(*reports):
        tables = build_tables(
            spark,
            fund_daily_reports=list(reports),
            fund_registry=make_registry_rows("A"),
        )
        reports_df = tables["bronze_fund_reports"]
        registry_df = tables["silver_cvm_registry"]
        fund_mart.update_fund_mart(store, reports_df, registry_df)
        return store.snapshot().stored[fund_mart.FUND_MONTHS.name].folders

    partitions_before = update_mart(
        report(1, "2023-10-02", "100"),
        report(2, "2023-12-01", None),
        report(3, "2024-02-01", "150"),
    )
    partitions_after = update_mart(
        report(4, "2024-01-15", "120", source_month=date(2024, 5, 1))
    )
    mart_df = fund_mart.read_fund_mart(store)
    monthly_rows = collect_sorted_rows(
        mart_df, "month_start", "monthly_return", "return_index_base_100"
    )
    assert [row[1:] for row in monthly_rows] == [
        (None, 100),
        (0, 100),
        (pytest.approx(0.2), 120),
        (0.25, 150),
    ]
    assert partitions_after["2023"] == partitions_before["2023"]


def test_version_diff_reports_added_changed_and_removed_rows(spark, lake):
    store = lake.store("versions")

    def publish_version(*months: int) -> int:
        transaction_rows = [
            make_transaction(n, f"2024-0{month}-10") for n, month in enumerate(months)
        ]
        tables = build_tables(
            spark, internal_transactions=transaction_rows, internal_funds=[PRODUCT]
        )
        return versions.publish_flow_mart(store, tables[versions.FLOW_MART])

    assert (publish_version(1, 2, 3), publish_version(1, 2, 2, 4)) == (1, 2)
    assert collect_sorted_rows(
        versions.diff_flow_mart_versions(store, 1), "change", "old_count", "new_count"
    ) == [
        ("added", None, 1),
        ("changed", 1, 2),
        ("removed", 1, None),
    ]
