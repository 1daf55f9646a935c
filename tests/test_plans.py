"""Tests for the warehouse business rules, using inputs small enough to verify by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pytest import approx

from cotista.plans import analyses, dashboard, universe
from cotista.plans.tables import Tables
from cotista.schemas import GOLD, SILVER
from cotista.settings import Period, Settings
from tests.support import (
    CUSTOMER,
    PRODUCT,
    make_transaction,
    make_registry_rows,
    report,
    collect_sorted_rows,
    build_tables,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def make_monthly_fund_rows(
    fund: str = "A", name: str = "Alfa", **measures: list
) -> list[dict]:
    """Build consecutive monthly rows for one fund from January 2024, given a list of values per measure."""
    return [
        {
            "fund_cnpj": fund,
            "public_fund_name": name,
            "month_start": date(2024, month, 1),
        }
        | dict(zip(measures, values, strict=True))
        for month, values in enumerate(zip(*measures.values(), strict=True), 1)
    ]


def collect_column(df, order_col: str, value_col: str) -> list:
    return [value for _, value in collect_sorted_rows(df, order_col, value_col)]


@pytest.mark.parametrize(
    "options",
    [
        {"start_year": 2025, "end_year": 2024},
        {"start_year": 2025, "as_of": date(2024, 12, 31)},
        {"fund_limit": 0},
    ],
)
def test_invalid_settings_are_rejected(options):
    with pytest.raises(ValueError):
        Settings(**options)


def test_every_table_matches_declared_schema(spark):
    tables = build_tables(spark)
    for name, schema in (SILVER | GOLD).items():
        assert tables[name].dtypes == list(schema.columns.items()), name


def test_failed_table_is_not_retried_for_each_downstream_table(spark, tiny_dir):
    attempts = []

    def fail_to_persist(name, plan):
        attempts.append(name)
        raise OSError("no space for the test")

    tables = Tables(spark, tiny_dir, keep=fail_to_persist)
    for mart in ("gold_city_investment", "gold_internal_flows_monthly"):
        with pytest.raises(OSError, match="no space"):
            tables[mart].count()
    assert attempts == ["silver_internal_transactions"]


@pytest.mark.parametrize(
    ("prices", "returns"),
    [
        ([None, "100", None, "110"], [None, None, 0.0, approx(0.1)]),
        (["100", "0", "50"], [None, -1.0, None]),
    ],
)
def test_daily_returns_forward_fill_missing_prices(spark, prices, returns):
    reports = [report(-n, f"2024-01-0{n}", price) for n, price in enumerate(prices, 1)]
    daily_df = build_tables(spark, fund_daily_reports=reports)["silver_cvm_fund_daily"]
    assert collect_column(daily_df, "date", "daily_return") == returns


def test_daily_reports_roll_up_to_monthly_metrics_and_risk_ratio(spark):
    reports = [
        report(1, "2024-01-02", "100", vl_patrim_liq="1000", captc_dia="30"),
        report(2, "2024-01-03", "110", vl_patrim_liq="1100,50", resg_dia="10"),
        report(3, "2024-01-04", "99"),
    ]
    tables = build_tables(
        spark, fund_daily_reports=reports, fund_registry=make_registry_rows("A")
    )
    monthly_row = tables["gold_public_funds_monthly"].first()
    assert (monthly_row.net_worth, monthly_row.monthly_net_flow) == (
        Decimal("1100.50"),
        20,
    )
    assert (monthly_row.monthly_return, monthly_row.volatility) == approx(
        (-0.01, 0.02**0.5)
    )
    assert monthly_row.return_index_base_100 == 99
    assert tables["gold_risk_return"].first().return_risk_ratio == approx(
        -0.01 / 0.02**0.5
    )


def test_duplicate_dates_use_arrival_order_and_returns_span_months(spark):
    reports = [
        report(9, "2024-01-31", "80"),
        report(1, "2024-01-31", "100"),
        report(2, "2024-02-01", "88"),
    ]
    tables = build_tables(
        spark, fund_daily_reports=reports, fund_registry=make_registry_rows("A")
    )
    fact_df = tables["fact_public_fund_monthly"]
    assert collect_column(fact_df, "month_start", "monthly_return") == approx(
        [-0.2, 0.1]
    )
    assert collect_column(fact_df, "month_start", "volatility") == [None, None]


def test_registry_deduplication_keeps_first_row_even_with_null_name(spark):
    registry_rows = [
        {"registry_seq": 2, "cnpj_fundo": "A", "denom_social": "Alfa", "sit": "NORMAL"},
        {"registry_seq": 1, "cnpj_fundo": "A", "sit": "CANCELADA"},
    ]
    tables = build_tables(
        spark, fund_daily_reports=[report(1, "2024-01-02")], fund_registry=registry_rows
    )
    deduplicated_rows = collect_sorted_rows(
        tables["silver_cvm_registry"], "public_fund_name", "status"
    )
    assert deduplicated_rows == [(None, "CANCELADA")]
    assert tables["fact_public_fund_monthly"].count() == 0


def test_return_index_compounds_negative_and_zero_factors(spark):
    monthly_rows = make_monthly_fund_rows(monthly_return=[0.1, None, -1.5, -1.0])
    mart_df = build_tables(spark, fact_public_fund_monthly=monthly_rows)[
        "gold_public_funds_monthly"
    ]
    assert collect_column(mart_df, "month_start", "return_index_base_100") == [
        110,
        110,
        -55,
        0,
    ]


def test_mart_compounds_returns_while_rankings_average_or_skip_them(spark):
    monthly_rows = make_monthly_fund_rows(
        "A", monthly_return=[0.1, 0.1], volatility=[0.02, 0.02]
    )
    monthly_rows += make_monthly_fund_rows(
        "B", monthly_return=[0.1, -1.0], volatility=[0.0, 0.0]
    )
    monthly_rows += make_monthly_fund_rows("C", monthly_return=[None])
    tables = build_tables(spark, fact_public_fund_monthly=monthly_rows)
    fact_df = tables["fact_public_fund_monthly"]
    mart_df = tables["gold_risk_return"]
    assert collect_column(mart_df, "fund_cnpj", "accumulated_return") == approx(
        [0.21, -1, 0]
    )
    assert collect_column(mart_df, "fund_cnpj", "return_risk_ratio") == [
        approx(10.5),
        None,
        None,
    ]
    return_ranking_df = analyses.accumulated_return_ranking(fact_df)
    assert collect_column(
        return_ranking_df, "position", "accumulated_return"
    ) == approx([0.21, 0.1])
    ratio_ranking_df = analyses.mean_return_risk_ranking(fact_df)
    assert collect_column(ratio_ranking_df, "position", "return_risk_ratio") == [
        approx(5),
        None,
        None,
    ]


def test_each_transaction_mart_drops_different_orphan_rows(spark):
    transactions = [
        make_transaction(1, amount="1"),
        make_transaction(2, amount="10", customer_id=9),
        make_transaction(3, amount="100", fund_key="??"),
        make_transaction(4, "2020-12-31", amount="1000"),
        make_transaction(5, amount="abc"),
        make_transaction(6, transaction_type="aplicacao"),
    ]
    tables = build_tables(
        spark,
        internal_transactions=transactions,
        internal_customers=[CUSTOMER],
        internal_funds=[PRODUCT],
    )
    metric_cols = ("applications", "transaction_count")
    assert collect_sorted_rows(tables["gold_internal_flows_monthly"], *metric_cols) == [
        (11, 4)
    ]
    assert collect_sorted_rows(
        tables["gold_investor_profile_fund_type"], *metric_cols
    ) == [(1001, 4)]
    assert collect_sorted_rows(
        tables["gold_city_investment"], *metric_cols, "investor_count"
    ) == [(1101, 5, 1)]


def test_max_amounts_sum_without_precision_loss(spark):
    max_amount = "999999999999999999.99"
    transactions = [
        make_transaction(n, amount=amount)
        for n, amount in enumerate([max_amount, max_amount, "-0.01"])
    ]
    transactions += [make_transaction(3, amount=f"-{max_amount}")]
    transactions += [make_transaction(4, amount="0.03", transaction_type="Resgate")]
    tables = build_tables(
        spark, internal_transactions=transactions, internal_funds=[PRODUCT]
    )
    total = tables["gold_internal_flows_monthly"].first().net_flow_amount
    assert total == Decimal("999999999999999999.95")


def test_inflation_only_month_has_zero_rate_and_null_flows(spark):
    body = '[{"data": "01/01/2024", "valor": "0.25"}]'
    response = {"response_id": 1, "series_code": 433, "body": body}
    tables = build_tables(spark, indicator_responses=[response])
    assert collect_sorted_rows(tables["gold_macro_funds_monthly"]) == [
        (JANUARY, 0.0, 0.25, *[None] * 6)
    ]


def test_other_tickers_add_months_to_market_comparison(spark):
    monthly_rows = [
        {"ticker": "^ZQBX", "month_start": JANUARY, "monthly_return": 0.5},
        {"ticker": "OTHER", "month_start": FEBRUARY, "monthly_return": 0.2},
    ]
    mart_df = build_tables(spark, fact_market_monthly=monthly_rows)[
        "gold_market_comparison_monthly"
    ]
    assert collect_sorted_rows(mart_df) == [
        (JANUARY, None, 0.5, None, None, 150.0),
        (FEBRUARY, *[None] * 5),
    ]


def test_funds_are_selected_by_max_net_worth_in_latest_usable_file(spark):
    fund_sizes = [
        ("A", "100", 2),
        ("A", "10", 2),
        ("B", "60", 2),
        ("OLD", "999", 1),
        ("NEW", "n/d", 3),
    ]
    raw_reports = [
        report(
            n,
            "s/d",
            fund=fund,
            vl_patrim_liq=net_worth,
            source_month=date(2024, month, 1),
        )
        for n, (fund, net_worth, month) in enumerate(fund_sizes)
    ]
    reports_df = build_tables(spark, fund_daily_reports=raw_reports)[
        "bronze_fund_reports"
    ]
    selected_df = universe.select_largest_funds(reports_df, 5)
    assert collect_sorted_rows(selected_df) == [
        (1, "A", 100, FEBRUARY),
        (2, "B", 60, FEBRUARY),
    ]
    assert (
        universe.restrict_to_funds(
            reports_df, universe.select_largest_funds(reports_df, 1)
        ).count()
        == 2
    )
    assert universe.restrict_to_funds(reports_df, selected_df.limit(0)).count() == 0
    assert universe.restrict_to_funds(reports_df, None).count() == 5
    with pytest.raises(ValueError, match="fund limit"):
        universe.select_largest_funds(reports_df, 0)


def test_net_worth_kpi_uses_latest_row_in_period_even_if_null(spark):
    monthly_rows = make_monthly_fund_rows(
        net_worth=[Decimal(5000), None], monthly_return=[0.1, 0.3]
    )
    tables = build_tables(spark, fact_public_fund_monthly=monthly_rows)
    marts = tables["gold_public_funds_monthly"], tables["gold_internal_flows_monthly"]
    assert dict(
        collect_sorted_rows(dashboard.overview_kpis(*marts), "kpi", "short_text")
    ) == {
        **dict.fromkeys(
            ["net_worth", "applications", "redemptions", "net_flow_amount"], "R$ 0,00"
        ),
        "avg_monthly_return": "20,00%",
    }
    january_kpis_df = dashboard.overview_kpis(*marts, Period(JANUARY, JANUARY))
    assert ("net_worth", 5000.0, "R$ 5,00 mil", "R$ 5.000,00") in collect_sorted_rows(
        january_kpis_df
    )


def test_top_funds_history_includes_same_name_funds_without_duplicates(spark):
    fund_sizes = [
        ("A", "Alfa", 9),
        ("B", "Alfa", 8),
        ("C", "Beta", 7),
        ("D", "Alfa", 1),
    ]
    monthly_rows = [
        row
        for f, name, n in fund_sizes
        for row in make_monthly_fund_rows(f, name, net_worth=[Decimal(n)])
    ]
    mart_df = build_tables(spark, fact_public_fund_monthly=monthly_rows)[
        "gold_public_funds_monthly"
    ]
    assert collect_sorted_rows(
        dashboard.top_funds_history(mart_df, k=2), "fund_cnpj"
    ) == [("A",), ("B",), ("D",)]
