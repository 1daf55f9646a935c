"""Cross-check named queries against their reference SQL in DuckDB."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from cotista.cli import named_queries
from cotista.cross_check import definitions, build_duckdb_sql
from cotista.incremental.fund_days import current_fund_days
from cotista.plans.tables import Tables
from tests.support import assert_matches_sql

QUERIES = named_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & definitions().keys())
SKEW_AWARE_QUERIES = [
    "silver_cvm_fund_daily",
    "silver_market_daily",
    "gold_public_funds_monthly",
    "net_worth_history",
    "fund_table",
    "ledger_integrity_check",
    "flow_cube",
    "redemption_lot_matching",
]


@pytest.fixture(scope="module", params=["small_dir", "messy_dir", "empty_dir"])
def comparisons(spark, request) -> dict[str, Future]:
    """Return a future per selected comparison on one dataset. They are small and run in parallel."""
    raw_dir = request.getfixturevalue(request.param)
    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]

    def check_query(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, raw_dir), build_duckdb_sql(name), raw_dir
        )

    with ThreadPoolExecutor(6) as pool:
        query_names = sorted({item.callspec.params["name"] for item in selected_tests})
        return {name: pool.submit(check_query, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_skew_handling_does_not_change_result(
    spark, messy_dir, spread_out, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_matches_sql(
        QUERIES[name](spark, messy_dir), build_duckdb_sql(name), messy_dir
    )


@pytest.mark.parametrize(
    "name", ["full_refresh", "read_indicator_series", "formatted_fund_report"]
)
def test_result_does_not_depend_on_session_defaults(spark, messy_dir, configure, name):
    configure(
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        }
    )
    assert_matches_sql(
        QUERIES[name](spark, messy_dir), build_duckdb_sql(name), messy_dir
    )


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - definitions().keys()))
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_date_dimension(spark, empty_dir):
    assert_matches_sql(
        Tables(spark)["dim_date"], build_duckdb_sql("dim_date"), empty_dir
    )


def test_current_fund_days(spark, messy_dir):
    fund_daily_df = current_fund_days(Tables(spark, messy_dir)["bronze_fund_reports"])
    assert_matches_sql(fund_daily_df, build_duckdb_sql("current_fund_days"), messy_dir)
