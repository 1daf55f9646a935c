"""Tests with hand-computed expected results, covering ties, nulls and boundary conditions."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from cotista.analytics import investors, macro, performance
from cotista.analytics.cohorts import cohort_retention
from cotista.analytics.lots import match_lots
from cotista.incremental.fund_days import current_fund_days
from cotista.plans import analyses, dashboard
from cotista.plans.queries import REVIEW_PERIOD
from cotista.quality import filings
from cotista.schemas import MONEY, SCHEMAS
from cotista.settings import Period
from tests.support import (
    CUSTOMER,
    PRODUCT,
    assert_same_rows,
    create_df,
    make_transaction,
    report,
    collect_sorted_rows,
    build_tables,
)

JAN, FEB, MAR, APR, *_ = MONTHS = [date(2024, month, 1) for month in range(1, 13)]
FUND_FACT_TABLE = "fact_public_fund_monthly"


@pytest.fixture
def table(spark):
    """Return a factory that builds a table's DataFrame from tuples for a subset of its columns."""

    def build_df(table_name: str, columns: str, *rows: tuple):
        def cast_field(column: str, value):
            is_money = (
                SCHEMAS[table_name].columns[column] == MONEY and value is not None
            )
            return column, Decimal(value) if is_money else value

        return create_df(
            spark,
            table_name,
            [dict(map(cast_field, columns.split(), row)) for row in rows],
        )

    return build_df


def make_redemption(number: int, day: str, amount: str, **fields) -> dict:
    return make_transaction(number, day, amount, transaction_type="Resgate", **fields)


@pytest.fixture(scope="module")
def ledger(spark):
    """Build tables with two customers (one with null attributes) and edge-case transactions."""
    equity_fund = {
        "fund_key": "AC",
        "fund_name": "Shares",
        "fund_type": "Acoes",
        "risk_bucket": "Alto",
    }
    quotes = [
        ("2024-01-05", 4.0),
        ("2024-01-05", 5.0),
        ("2024-02-01", 0.0),
        ("2024-02-11", 9.0),
    ]
    return build_tables(
        spark,
        internal_funds=[PRODUCT, equity_fund | {"ticker": "ZQRI11.SA"}],
        internal_customers=[CUSTOMER, {"customer_id": 2}],
        internal_accounts=[{"account_id": 1, "channel": "App"}],
        internal_transactions=[
            make_transaction(1, "2024-01-10", "100"),
            make_redemption(2, "2024-02-10", "130"),
            make_transaction(3, "2024-01-04", "20", fund_key="AC"),
            make_redemption(4, "2024-02-10", "5", fund_key="AC"),
            make_transaction(5, "2024-01-31", "100", customer_id=2, account_id=9),
            make_transaction(
                6, "2024-03-01", "7", customer_id=2, transaction_type="aplicacao"
            ),
            make_transaction(7, "2020-12-31", "1", customer_id=None),
        ],
        market_quotes=[
            {"quote_id": quote_id, "quote_time": day, "single_close": close}
            for quote_id, (day, close) in enumerate(quotes)
        ],
    )


def test_positions_have_running_totals_per_product_and_customer(ledger):
    assert collect_sorted_rows(
        investors.customer_positions(ledger["fact_transactions"])
    ) == [
        (1, "AC", JAN, 20, 20, 120),
        (1, "AC", FEB, -5, 15, -15),
        (1, "RF", JAN, 100, 100, 120),
        (1, "RF", FEB, -130, -30, -15),
        (2, "RF", JAN, 100, 100, 100),
        (2, "RF", MAR, 0, 100, 100),
    ]


def test_flow_cube_distinguishes_null_dimensions_from_subtotals(ledger):
    table_names = (
        "fact_transactions",
        "dim_customer",
        "silver_internal_accounts",
        "dim_fund",
    )
    cube_df = investors.flow_cube(*(ledger[name] for name in table_names))
    assert collect_sorted_rows(cube_df.filter("rolled_up IN (7, 14, 15)")) == [
        (7, 2020, None, None, None, 1, 0, 0, 1),
        (7, 2024, None, None, None, 220, 135, 2, 6),
        (14, None, None, None, None, 100, 0, 1, 1),
        (14, None, None, None, "App", 121, 135, 2, 6),
        (15, None, None, None, None, 221, 135, 2, 7),
    ]


def test_units_use_latest_positive_close_as_of_transaction_date(ledger):
    table_names = "fact_transactions", "silver_internal_funds", "market_prices"
    units_df = investors.listed_product_units(
        *(ledger[name] for name in table_names), date(2026, 12, 31)
    )
    assert collect_sorted_rows(
        units_df, "transaction_id", "price_date", "close", "units"
    ) == [
        (3, None, None, None),
        (4, date(2024, 1, 5), 5, -1),
    ]


def test_suitability_flags_only_subscriptions_exceeding_known_risk_profile(ledger):
    table_names = "fact_transactions", "dim_customer", "dim_fund"
    exposure_df = investors.compute_suitability_exposure(
        *(ledger[name] for name in table_names)
    )
    assert collect_sorted_rows(exposure_df) == [("Moderado", 2024, 1, 1, 120, 20)]


def test_flow_analyses_keep_null_dimensions_and_exclude_out_of_range_years(
    ledger, table
):
    transactions_df, dates_df, funds_df = (
        ledger[name] for name in ("fact_transactions", "dim_date", "dim_fund")
    )
    assert collect_sorted_rows(
        analyses.flows_by_fund_type(transactions_df, dates_df, funds_df)
    ) == [
        (JAN, "Acoes", 20, 0, 20),
        (JAN, "Renda Fixa", 200, 0, 200),
        (FEB, "Acoes", 0, 5, -5),
        (FEB, "Renda Fixa", 0, 130, -130),
        (MAR, "Renda Fixa", 0, 0, 0),
    ]
    assert collect_sorted_rows(
        analyses.applications_by_profile(
            transactions_df, ledger["dim_customer"], funds_df
        )
    ) == [
        ("Acoes", 1, "Moderado", 20),
        ("Renda Fixa", 1, "Moderado", 100),
        ("Renda Fixa", 2, None, 100),
    ]
    assert collect_sorted_rows(
        analyses.applications_by_city(transactions_df, ledger["dim_customer"])
    ) == [
        (1, "Recife", "PE", 120, -15),
        (2, None, None, 100, 100),
    ]
    rates_df = table(
        "fact_macro_monthly", "month_start selic_monthly_pct", (FEB, 0.8), (APR, 0.9)
    )
    assert collect_sorted_rows(
        analyses.selic_vs_fixed_income(transactions_df, dates_df, funds_df, rates_df)
    ) == [(FEB, 0.8, -130)]


def test_fund_and_market_analyses_keep_null_measures(table):
    funds_df = table(
        FUND_FACT_TABLE,
        "fund_cnpj month_start net_worth monthly_return",
        *[
            ("A", JAN, None, 0.1),
            ("C", JAN, 5, None),
            ("B", JAN, 5, 0.2),
            ("A", FEB, -1, 0.3),
        ],
    )
    ranked_rows = collect_sorted_rows(
        analyses.net_worth_history(funds_df), "month_start", "position", "fund_cnpj"
    )
    assert ranked_rows == [(JAN, 1, "B"), (JAN, 2, "C"), (JAN, 3, "A"), (FEB, 1, "A")]
    ipca_returns_df = analyses.ipca_vs_fund_returns(
        funds_df, table("fact_macro_monthly", "month_start", (FEB,))
    )
    assert collect_sorted_rows(ipca_returns_df) == [(FEB, "A", None, None, 0.3)]
    market_df = table(
        "fact_market_monthly", "ticker month_start", ("X", JAN), ("x", JAN), ("Y", FEB)
    )
    comparison_df = analyses.market_vs_benchmark(market_df, ["X", "Y"])
    assert collect_sorted_rows(comparison_df) == [
        (JAN, "X", None, None),
        (FEB, "Y", None, None),
    ]


def test_cohort_retention_tracks_churn_and_reactivation(spark):
    transactions = [
        make_redemption(1, "2023-12-05", "10"),
        make_transaction(2, "2024-01-05", "10"),
        make_transaction(3, "2024-03-05", "1"),
        make_transaction(4, "2024-01-09", "5", customer_id=2),
        make_redemption(5, "2024-04-09", "5", customer_id=2),
        make_transaction(6, "2024-01-09", "-5", customer_id=3),
    ]
    transactions_df = build_tables(spark, internal_transactions=transactions)[
        "fact_transactions"
    ]
    assert collect_sorted_rows(
        cohort_retention(transactions_df, Period(FEB, date(2024, 4, 30)))
    ) == [
        (JAN, FEB, 1, 2, 0, 0, 1, 0.5),
        (JAN, MAR, 2, 2, 1, 1, 2, 1.0),
        (JAN, APR, 3, 2, 1, -5, 1, 0.5),
    ]


def test_redemptions_match_prior_subscriptions_in_fifo_order(spark):
    transactions = [
        make_redemption(1, "2024-01-01", "3"),
        make_transaction(2, "2024-01-01", "10"),
        make_transaction(3, "2024-01-02", "5"),
        make_redemption(4, "2024-01-05", "10"),
        make_redemption(5, "2024-01-06", "9"),
        make_transaction(6, "2024-01-07", "2"),
        make_transaction(7, "2024-01-08", "8"),
        make_redemption(8, "2024-01-08", "3"),
    ]
    lots_df = match_lots(
        build_tables(spark, internal_transactions=transactions)["fact_transactions"]
    )
    assert collect_sorted_rows(
        lots_df, "subscription_id", "redemption_id", "amount", "holding_days"
    ) == [
        (None, 1, 3, None),
        (None, 5, 4, None),
        (2, 4, 10, 4),
        (3, 5, 5, 4),
        (6, 8, 2, 1),
        (7, None, 7, None),
        (7, 8, 1, 0),
    ]


def fund_days(spark, *reports: dict):
    return current_fund_days(
        build_tables(spark, fund_daily_reports=reports)["bronze_fund_reports"]
    )


def test_max_drawdown_uses_earliest_peak_and_trough(spark):
    prices = ["10", "10", "5", "0", "10", "5", "1"]
    reports = [report(n, f"2024-01-0{n}", price) for n, price in enumerate(prices, 1)]
    reports += [report(8, "2024-01-07", "6"), report(9, "2024-01-01", "3", "B")]
    assert collect_sorted_rows(
        performance.max_drawdowns(fund_days(spark, *reports))
    ) == [
        ("A", -0.5, date(2024, 1, 1), date(2024, 1, 3), date(2024, 1, 5)),
        ("B", 0, None, None, None),
    ]


def test_net_worth_break_requires_deviation_above_one_percent(spark):
    daily_values = [("1", "100", None), ("2", "211", "10"), ("2", "200", None)]
    daily_values += [("0", "9", None), ("1", "1", None)]
    reports = [
        report(n, f"2024-01-0{n}", price, vl_patrim_liq=net_worth, captc_dia=inflow)
        for n, (price, net_worth, inflow) in enumerate(daily_values, 1)
    ]
    assert collect_sorted_rows(
        filings.find_net_worth_breaks(fund_days(spark, *reports))
    ) == [
        ("A", date(2024, 1, 3), date(2024, 1, 2), 200, 211),
        ("A", date(2024, 1, 4), date(2024, 1, 3), 9, 0),
    ]


def test_unnamed_funds_report_first_matching_reason(spark):
    fund_names = [
        ("B", " \t"),
        ("B", "Too late"),
        ("C", " C "),
        ("D", "00.000.000/0001-00"),
        ("E", "Real"),
    ]
    tables = build_tables(
        spark,
        fund_registry=[
            {"registry_seq": n, "cnpj_fundo": fund, "denom_social": name}
            for n, (fund, name) in enumerate(fund_names)
        ],
        fund_daily_reports=[
            report(9, "2024-01-01", vl_patrim_liq="7"),
            *(report(n, "2024-01-02", fund=fund) for n, fund in enumerate("ABCDE")),
        ],
    )
    assert collect_sorted_rows(
        filings.find_unnamed_funds(
            tables["bronze_fund_reports"], tables["silver_cvm_registry"]
        )
    ) == [
        ("A", "not_registered", 2, 7),
        ("B", "no_name", 1, None),
        ("C", "name_is_id", 1, None),
        ("D", "name_is_id", 1, None),
    ]


def test_benchmark_risk_requires_six_months_with_selic_rate(table):
    benchmark_returns = list(zip(MONTHS, [0.25, -0.25] * 3 + [9.0]))
    fund_returns = [("double", month, 2 * rate) for month, rate in benchmark_returns]
    fund_returns += [("flat", month, 0.5) for month in MONTHS] + [
        ("young", m, 0.5) for m in MONTHS[1:]
    ]
    risk_df = performance.benchmark_risk(
        table(FUND_FACT_TABLE, "fund_cnpj month_start monthly_return", *fund_returns),
        table(
            "fact_market_monthly",
            "ticker month_start monthly_return",
            *(("I", *r) for r in benchmark_returns),
        ),
        table(
            "fact_macro_monthly",
            "month_start selic_monthly_pct",
            *zip(MONTHS, [25.0] * 6 + [0]),
        ),
        "I",
    )
    benchmark_stddev = 0.25 * (6 / 5) ** 0.5
    expected = [
        ("double", 6, 2.0, benchmark_stddev, -0.25 / (2 * benchmark_stddev)),
        ("flat", 6, 0.0, benchmark_stddev, None),
    ]
    assert_same_rows(risk_df.collect(), expected)


def test_return_equal_to_inflation_is_not_counted_as_above_inflation(spark):
    rows = [("A", 0.25, 25.0), ("A", 1.0, 0.0), ("A", None, 5.0), ("C", 0.0, -100.0)]
    rows += [("B", rate, 50 * rate) for rate in (0.0, 1.0, 2.0)]
    ipca_returns_df = spark.createDataFrame(
        rows, ["fund_cnpj", "monthly_return", "ipca_monthly_pct"]
    )
    expected = [("A", 2, 1, 1.0, None), ("B", 3, 2, 1.0, 1.0), ("C", 1, 1, None, None)]
    assert_same_rows(macro.inflation_sensitivity(ipca_returns_df).collect(), expected)


def test_rate_flow_correlation_joins_flows_to_lagged_observed_rates(spark, table):
    rates_df = table(
        "fact_macro_monthly",
        "month_start selic_monthly_pct",
        *zip(MONTHS, [1, 2, 4, 0]),
    )
    rows = [("T", FEB, 10), ("T", MAR, 20), ("T", APR, 40), (None, FEB, 1)]
    flows_df = spark.createDataFrame(rows, ["fund_type", "month_start", "net_flow"])
    expected = [
        (0, 2, None, None),
        (1, 3, 1.0, 10.0),
        (2, 2, None, None),
        (3, 1, None, None),
    ]
    assert_same_rows(
        macro.rate_flow_correlation(flows_df, rates_df).drop("fund_type").collect(),
        expected,
    )


def test_trailing_year_window_spans_twelve_calendar_months(table):
    rows = [
        ("A", month, 1.0 if month == JAN else 0.0, 1)
        for month in [*MONTHS, date(2025, 2, 1)]
    ]
    funds_df = table(
        FUND_FACT_TABLE, "fund_cnpj month_start monthly_return monthly_net_flow", *rows
    )
    assert_same_rows(
        performance.trailing_year_metrics(funds_df)
        .filter("month_start >= '2024-11-01'")
        .collect(),
        [
            ("A", date(2024, 11, 1), 11, None, None, 11),
            ("A", date(2024, 12, 1), 12, 1.0, (1 / 12) ** 0.5, 12),
            ("A", date(2025, 2, 1), 11, None, None, 11),
        ],
    )


def test_asset_class_returns_are_weighted_by_positive_prior_month_net_worth(table):
    rows = [
        (fund, JAN, net_worth, 0.5)
        for fund, net_worth in zip("ABCDEFG", [30, 10, 20, 20, 10, 10, -9])
    ]
    rows += [
        ("A", FEB, None, 1.0),
        ("B", FEB, None, -1.0),
        ("G", FEB, 0, 9.0),
        ("Z", FEB, 1, 9.0),
    ]
    metrics_df = performance.asset_class_monthly_metrics(
        table(FUND_FACT_TABLE, "fund_cnpj month_start net_worth monthly_return", *rows),
        table(
            "silver_cvm_registry",
            "fund_cnpj public_fund_class",
            ("Z",),
            *zip("ABCDEFG", "X" * 7),
        ),
    )
    assert collect_sorted_rows(metrics_df) == [
        ("X", JAN, 7, 91, 0, None, 0.9),
        ("X", FEB, 3, 0, 0, 0.5, None),
    ]


def test_fund_charts_break_ties_by_id_and_sort_nulls_last(table):
    rows = [("C", 0.5, 2.0), ("B", 0.5, 2.0), ("A", 0.0, None), ("D", -1.0, -3.0)]
    risk_df = table(
        "gold_risk_return", "fund_cnpj accumulated_return return_risk_ratio", *rows
    )
    for chart_fn, limit, expected_order in [
        (dashboard.top_accumulated_returns, 3, "BCA"),
        (dashboard.risk_return_ranking, 3, "BCD"),
        (dashboard.risk_return_ranking, 15, "BCDA"),
    ]:
        assert collect_sorted_rows(
            chart_fn(risk_df, limit), "position", "fund_cnpj"
        ) == list(enumerate(expected_order, 1))


def test_flow_charts_sum_across_products_and_break_ties_by_earliest_month(table):
    flows_df = table(
        "gold_internal_flows_monthly",
        "month_start applications redemptions net_flow_amount",
        *[(FEB, 3, 0, 3), (FEB, 2, 0, 2), (JAN, 6, 1, 5), (MAR, 0, 4, -4)],
    )
    volumes_df = dashboard.monthly_flow_volumes(flows_df, Period(date(2024, 1, 2), FEB))
    assert collect_sorted_rows(volumes_df) == [
        (FEB, "applications", 5),
        (FEB, "redemptions", 0),
    ]
    assert collect_sorted_rows(dashboard.top_net_flow_months(flows_df)) == [
        (1, JAN, "01/2024", 5),
        (2, FEB, "02/2024", 5),
        (3, MAR, "03/2024", -4),
    ]


def test_investor_charts_break_ties_by_code_point(table):
    rows = [("SP", "a", 5), ("SP", "B ", 5), ("RJ", "z", 5), ("AC", "a", 1)]
    cities_df = dashboard.top_cities(
        table("gold_city_investment", "state city applications", *rows), 3
    )
    assert collect_sorted_rows(cities_df, "position", "cidade_uf") == [
        (1, "z - RJ"),
        (2, "B  - SP"),
        (3, "a - SP"),
    ]
    profiles_df = table(
        "gold_investor_profile_fund_type",
        "fund_type investor_profile applications",
        *rows,
    )
    ranked_rows = collect_sorted_rows(
        dashboard.profile_ranking(profiles_df),
        "fund_type",
        "position",
        "investor_profile",
    )
    assert ranked_rows == [
        ("AC", 1, "a"),
        ("RJ", 1, "z"),
        ("SP", 1, "B "),
        ("SP", 2, "a"),
    ]


def test_review_period_excludes_march_2021_and_includes_november_2026(table):
    boundary_months = [
        date(2021, 3, 1),
        date(2021, 4, 1),
        date(2026, 11, 1),
        date(2026, 12, 1),
    ]
    first_month, last_month = boundary_months[1:3]
    rows = [*zip(boundary_months, "AAAA", [9, None, 1, 9]), (first_month, "B", 1)]
    funds_df = table(
        "gold_public_funds_monthly", "month_start fund_cnpj net_worth", *rows
    )
    fund_rows = collect_sorted_rows(
        dashboard.fund_table(funds_df, REVIEW_PERIOD),
        "position",
        "month_start",
        "fund_cnpj",
    )
    assert fund_rows == [
        (1, last_month, "A"),
        (2, first_month, "B"),
        (3, first_month, "A"),
    ]
    rates_df = table(
        "gold_macro_funds_monthly",
        "month_start selic_monthly_pct",
        *zip(boundary_months, range(4)),
    )
    assert collect_sorted_rows(
        dashboard.macro_panel_series(rates_df, REVIEW_PERIOD)
    ) == [
        (first_month, 1, None, None, None),
        (last_month, 2, None, None, None),
    ]
    index_rows = zip(boundary_months[:2], [110, 121])
    market_df = table(
        "gold_market_comparison_monthly",
        "month_start asset_index_base_100",
        *index_rows,
    )
    assert collect_sorted_rows(
        dashboard.market_index_series(market_df, REVIEW_PERIOD)
    ) == [
        (first_month, "asset_index_base_100", 121),
        (first_month, "benchmark_index_base_100", None),
    ]
