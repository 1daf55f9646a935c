"""Test that daily tables are partitioned by year without tasks buffering rows for a sort."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from cotista.jobs import queries as jobs
from cotista.jobs.refresh import Sources, refresh
from cotista.plans import queries as plans
from cotista.plans.publish import read_period
from cotista.runtime import writing_unsorted
from cotista.settings import REPORTING_DATE, Period, Settings
from tests.support import (
    make_transaction,
    report,
    collect_sorted_rows,
    write_files,
    write_raw_tables,
    build_zip,
)

YEARS = [2024, 2021, 2023, 2021, 2024]
MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture(scope="module")
def raw_dir(spark, tmp_path_factory) -> str:
    transactions = [
        make_transaction(txn_id, f"{year}-01-10") for txn_id, year in enumerate(YEARS)
    ]
    return write_raw_tables(
        spark, tmp_path_factory.mktemp("years"), internal_transactions=transactions
    )


def assert_partitioned_by_year_without_sort(layer, table: str) -> None:
    """Assert that each transaction is in its year's partition and the write plan has no sort."""
    snapshot = layer.snapshot()
    assert snapshot.partitions(table) == sorted(set(YEARS))
    for year in set(YEARS):
        expected = [
            (txn_id,) for txn_id, txn_year in enumerate(YEARS) if txn_year == year
        ]
        assert (
            collect_sorted_rows(snapshot.read(table, [year]), "transaction_id")
            == expected
        )
    assert_written_unsorted(layer, table, 2024)


def assert_written_unsorted(layer, table: str, partition: int) -> None:
    write_id = Path(
        layer.snapshot().stored[table].folders[str(partition)][0]
    ).parent.name
    layer.spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = layer.spark._jsparkSession.sharedState().statusStore().executionsList()
    executed_plans = (
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    )
    write_plan = next(plan for plan in executed_plans if write_id in plan)
    assert "WriteFiles" in write_plan and "Sort" not in write_plan


def test_fact_transactions_is_written_without_sort(spark, lake, raw_dir):
    plans.fact_transactions(spark, raw_dir, lake.path)
    assert_partitioned_by_year_without_sort(lake.gold, "fact_transactions")
    assert spark.conf.get(MAX_FILE_WRITERS_CONF) == "0"


def test_no_rows_are_lost_when_partitions_exceed_max_file_writers(
    spark, lake, raw_dir, configure
):
    configure({MAX_FILE_WRITERS_CONF: "2"})
    plans.fact_transactions(spark, raw_dir, lake.path)
    assert_partitioned_by_year_without_sort(lake.gold, "fact_transactions")
    assert spark.conf.get(MAX_FILE_WRITERS_CONF) == "2"


def test_out_of_range_years_do_not_exhaust_file_writers(spark, lake, tmp_path):
    # Synthetic dates. A task that hits the file writer limit falls back to a sort no plan shows.
    years = range(1950, 2100)
    transactions = [make_transaction(year, f"{year}-01-10") for year in years]
    input_dir = write_raw_tables(
        spark, tmp_path / "raw", internal_transactions=transactions
    )
    plans.fact_transactions(spark, input_dir, lake.path)
    snapshot = lake.gold.snapshot()
    with writing_unsorted(spark):
        assert len(snapshot.partitions("fact_transactions")) < int(
            spark.conf.get(MAX_FILE_WRITERS_CONF)
        )
    assert collect_sorted_rows(snapshot["fact_transactions"], "transaction_id") == [
        (year,) for year in years
    ]
    for start_year, end_year in [
        (1960, 1961),
        (1989, 1990),
        (2021, 2022),
        (2049, 2050),
    ]:
        period = Period(date(start_year, 1, 1), date(end_year, 12, 31))
        period_df = read_period(snapshot, "fact_transactions", period)
        assert collect_sorted_rows(period_df, "transaction_id") == [
            (start_year,),
            (end_year,),
        ]


def test_mart_build_writes_fact_transactions_without_sort(spark, lake, raw_dir):
    jobs.build_available_marts(spark, raw_dir, lake.path)
    assert_partitioned_by_year_without_sort(lake.gold, "fact_transactions")


def test_full_refresh_writes_transactions_without_sort(spark, lake, raw_dir):
    jobs.full_refresh(spark, raw_dir, lake.path)
    assert_partitioned_by_year_without_sort(lake.silver, "silver_internal_transactions")
    assert_partitioned_by_year_without_sort(lake.gold, "fact_transactions")


def test_refresh_from_landing_dirs_writes_transactions_without_sort(
    lake, raw_dir, tmp_path
):
    source_names = ("reports", "registry", "rates", "prices")
    landing_dirs = {
        f"{name}_dir": write_files(tmp_path / name, {}) for name in source_names
    }
    refresh(lake, Sources(raw_dir, **landing_dirs), Settings(as_of=REPORTING_DATE))
    assert_partitioned_by_year_without_sort(lake.silver, "silver_internal_transactions")
    assert_partitioned_by_year_without_sort(lake.gold, "fact_transactions")


def test_ledger_only_refresh_writes_transactions_without_sort(spark, lake, raw_dir):
    jobs.ledger_only_refresh(spark, raw_dir, lake.path)
    assert_partitioned_by_year_without_sort(lake.silver, "silver_internal_transactions")
    assert_partitioned_by_year_without_sort(lake.gold, "fact_transactions")


def test_full_refresh_writes_out_of_range_report_years_to_one_partition(
    spark, lake, tmp_path
):
    # Synthetic dates with mistyped years.
    report_dates = [date(1924, 1, 10), date(2024, 1, 10), date(2204, 1, 10)]
    reports = [report(day.year, day.isoformat()) for day in report_dates]
    input_dir = write_raw_tables(spark, tmp_path / "raw", fund_daily_reports=reports)
    jobs.full_refresh(spark, input_dir, lake.path)
    snapshot = lake.silver.snapshot()
    assert snapshot.partitions("silver_cvm_fund_daily") == [0, 2024]
    assert collect_sorted_rows(snapshot["silver_cvm_fund_daily"], "date") == [
        (day,) for day in report_dates
    ]


def test_landed_reports_are_partitioned_by_month_without_sort(lake, raw_dir, tmp_path):
    date_by_month = {202401: date(2024, 1, 10), 202402: date(2024, 2, 10)}
    files = {
        f"reports_{month}.zip": build_zip(
            {"m.csv": f"CNPJ_FUNDO;DT_COMPTC\nA;{day}".encode()}
        )
        for month, day in date_by_month.items()
    }
    sources = Sources(raw_dir, reports_dir=write_files(tmp_path / "reports", files))
    refresh(lake, sources, Settings(as_of=REPORTING_DATE))
    snapshot = lake.bronze.snapshot()
    for month, day in date_by_month.items():
        assert collect_sorted_rows(
            snapshot.read("bronze_fund_reports", [month]), "date"
        ) == [(day,)]
    assert_written_unsorted(lake.bronze, "bronze_fund_reports", 202401)


def test_ledger_only_refresh_writes_out_of_range_years_to_one_partition(
    spark, lake, tmp_path
):
    # Synthetic dates with mistyped years.
    years = [1924, 2024, 2204]
    transactions = [make_transaction(year, f"{year}-01-10") for year in years]
    input_dir = write_raw_tables(
        spark, tmp_path / "raw", internal_transactions=transactions
    )
    jobs.ledger_only_refresh(spark, input_dir, lake.path)
    layer_by_table = {
        "silver_internal_transactions": lake.silver,
        "fact_transactions": lake.gold,
    }
    for table, layer in layer_by_table.items():
        assert layer.snapshot().partitions(table) == [0, 2024]
        assert collect_sorted_rows(layer.read(table), "transaction_id") == [
            (year,) for year in years
        ]
