from __future__ import annotations

import re

import pytest

from cotista.cli import main
from tests.plain_files import read_raw_files, parse_typed_reports
from tests.support import (
    CUSTOMER,
    PRODUCT,
    make_transaction,
    write_files,
    write_parquet,
    write_raw_tables,
)


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns stdout without table padding."""

    def run_command(*args) -> str:
        main([str(arg) for arg in args])
        return re.sub(r" *\| *", "|", capsys.readouterr().out)

    return run_command


def test_end_to_end_from_raw_transactions_to_sql_and_dashboard(spark, run, tmp_path):
    transactions = [
        make_transaction(n, f"2024-{1 + n % 3:02}-10", customer_id=n % 11)
        for n in range(500)
    ]
    customers = [CUSTOMER | {"customer_id": n, "city": f"City {n}"} for n in range(11)]
    tables = {"internal_customers": customers, "internal_funds": [PRODUCT]}
    raw_dir = write_raw_tables(
        spark, tmp_path / "raw", internal_transactions=transactions, **tables
    )
    lake_dir = tmp_path / "lake"
    landing_dir = tmp_path / "landing"
    assert "|gold|dim_date|2191|" in run(
        "refresh", "--raw", raw_dir, "--lake", lake_dir, "--skip-public"
    )
    sql = "SELECT count(*) FROM fact_transactions JOIN dim_fund USING (fund_key)"
    assert "|500|" in run("sql", "--warehouse", lake_dir / "warehouse", sql)
    assert "|gold_city_investment|11|" in run("marts", "--lake", lake_dir)
    dashboard_output = run(
        "dashboard", "--lake", lake_dir, "--period", "2024-01-01", "2024-02-01"
    )
    assert (
        "|top_cities|11|" in dashboard_output
        and "|monthly_flow_volumes|4|" in dashboard_output
    )
    merge_output = run("merge", "transactions", "--raw", raw_dir, "--lake", lake_dir)
    assert "|current_transactions|500|" in merge_output
    write_parquet(
        spark, landing_dir / "export.parquet", "internal_transactions", transactions
    )
    assert "|monthly_flows|" in run(
        "stream", "monthly_flows", "--landing", landing_dir, "--lake", lake_dir
    )
    expirable_output = run("expirable", "--lake", lake_dir)
    assert (
        "/gold/gold_city_investment/" in expirable_output
        and "/fact_transactions/" not in expirable_output
    )


def test_landed_files_override_raw_tables(run, tiny_dir, tmp_path):
    reports_dir, registry_dir = (
        write_files(tmp_path / table, read_raw_files(tiny_dir, table))
        for table in ("report_files", "registry_files")
    )
    lake_dir = tmp_path / "lake"
    assert "|loaded|1|" in run("ingest", "--reports", reports_dir, "--lake", lake_dir)
    summary = run(
        "refresh",
        "--raw",
        tiny_dir,
        "--lake",
        lake_dir,
        "--reports",
        reports_dir,
        "--registry",
        registry_dir,
    )
    rows = parse_typed_reports(read_raw_files(tiny_dir, "report_files"))
    valid_row_count = sum(None not in row[4:6] for row in rows)
    assert f"|silver_cvm_fund_daily|{valid_row_count}|" in summary


@pytest.mark.parametrize("table", ["fund_days", "fund_mart"])
def test_merge_is_idempotent(run, tiny_dir, lake, table):
    for _ in range(2):
        run("merge", table, "--raw", tiny_dir, "--lake", lake.path)
        assert lake.store(table).latest_version() == 1


def test_named_query_writes_to_output_directory(spark, run, tiny_dir, tmp_path):
    run("query", "dim_fund", "--raw", tiny_dir, "--output", tmp_path / "funds")
    assert spark.read.parquet(str(tmp_path / "funds")).count() == 25


@pytest.mark.parametrize(
    "option", [("--fund-limit", 0), ("--start-year", 2030), ("--end-year", 2020)]
)
def test_rejects_invalid_options(run, tmp_path, option):
    with pytest.raises(SystemExit):
        run("refresh", "--raw", tmp_path, "--lake", tmp_path / "lake", *option)
    assert not (tmp_path / "lake").exists()
