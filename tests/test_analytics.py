"""Test analytics with no SQL equivalent against exact results and their documented guarantees."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from cotista.analytics import estimates, peers, performance, queries
from cotista.cross_check import prepend_ctes
from tests.support import (
    PRODUCT,
    create_df,
    make_transaction,
    make_registry_rows,
    collect_sorted_rows,
    run_duckdb,
    build_tables,
)


@pytest.fixture(params=["medium_dir", "messy_dir"])
def raw_dir(request) -> str:
    return request.getfixturevalue(request.param)


def select(sql: str, raw_dir: str) -> list[tuple]:
    return run_duckdb(prepend_ctes(sql), raw_dir)[1]


def assert_quantiles(
    result_df, groups: list[tuple], quantiles: tuple[float, ...]
) -> None:
    """Assert that each estimate is a value from its group, within a 0.1% rank error."""
    values_by_group = {group[:-1]: group[-1] for group in groups}
    rows = collect_sorted_rows(result_df)
    assert {row[:-4] for row in rows} == values_by_group.keys()
    for row in rows:
        values = values_by_group[row[:-4]]
        assert row[-4] == len(values)
        assert list(row[-3:]) == sorted(row[-3:])
        for quantile, estimate in zip(quantiles, row[-3:], strict=True):
            ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
            rank_error = min(abs(rank - quantile * len(values)) for rank in ranks)
            assert rank_error <= len(values) / 1000 + 1


def month(offset: int) -> date:
    return date(2021 + offset // 12, offset % 12 + 1, 1)


def test_approx_active_investors_is_within_tolerance(spark, raw_dir):
    sql = """
        SELECT fund_type, period, count(*), count(DISTINCT customer_id)
        FROM (
            SELECT *,
                unnest([strftime(month_start, '%Y-%m'), strftime(month_start, '%Y'), 'all'])
                    AS period
            FROM usable_transactions JOIN dim_fund USING (fund_key)
        )
        WHERE customer_id IS NOT NULL AND fund_type IS NOT NULL
        GROUP BY ALL
    """
    approx_rows = collect_sorted_rows(queries.approx_active_investors(spark, raw_dir))
    for approx, exact in zip(approx_rows, sorted(select(sql, raw_dir)), strict=True):
        assert approx[:3] == exact[:3]
        assert abs(approx[3] - exact[3]) <= max(2, 0.05 * exact[3])


def test_ticket_size_quantiles(spark, raw_dir):
    sql = """
        SELECT fund_type, transaction_type, year(transaction_date), list(amount ORDER BY amount)
        FROM typed_transactions JOIN dim_fund USING (fund_key)
        WHERE transaction_type IN ('Aplicacao', 'Resgate')
            AND fund_type IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
        GROUP BY ALL
    """
    result_df = queries.approx_amount_quantiles(spark, raw_dir)
    assert_quantiles(result_df, select(sql, raw_dir), (0.5, 0.9, 0.99))


def test_ticket_size_quantiles_preserve_decimal_precision(spark):
    amounts = ["-0.01", "123456789012345678.91", "999999999999999999.99"]
    transactions_df = create_df(
        spark, "internal_transactions", [make_transaction(1, amount=a) for a in amounts]
    )
    quantiles_df = estimates.ticket_size_quantiles(
        transactions_df, create_df(spark, "dim_fund", [PRODUCT])
    )
    assert collect_sorted_rows(quantiles_df, "p50", "p99") == [
        (Decimal(amounts[1]), Decimal(amounts[2]))
    ]


def test_return_tail_quantiles(spark, raw_dir):
    sql = """
        SELECT public_fund_class, year(date), list(daily_return ORDER BY daily_return)
        FROM silver_cvm_fund_daily JOIN silver_cvm_registry USING (fund_cnpj)
        WHERE daily_return IS NOT NULL AND public_fund_class IS NOT NULL
        GROUP BY ALL
    """
    result_df = queries.approx_return_tails(spark, raw_dir)
    assert_quantiles(result_df, select(sql, raw_dir), (0.01, 0.05, 0.5))


def test_money_weighted_return_solves_cash_flow_equation(spark, raw_dir):
    history_by_fund = defaultdict(list)
    sql = "SELECT fund_cnpj, month_start, net_worth, monthly_net_flow FROM fact_public_fund_monthly"
    for fund, *row in sorted(select(sql, raw_dir)):
        history_by_fund[fund].append(row)
    funded_months = {
        fund: [row for row in rows if (row[1] or 0) > 0]
        for fund, rows in history_by_fund.items()
    }

    def net_future_value(fund: str, rate: float) -> float:
        (start, opening, _), *_, (end, closing, _) = funded_months[fund]
        cash_flows = [(start, opening), (end, -closing)]
        cash_flows += [
            (day, flow) for day, _, flow in history_by_fund[fund] if start < day <= end
        ]
        return sum(
            float(amount)
            * (1 + rate) ** (12 * (end.year - day.year) + end.month - day.month)
            for day, amount in cash_flows
        )

    result = queries.fund_money_weighted_return(spark, raw_dir).collect()
    assert {row.fund_cnpj for row in result} == {
        f for f, rows in funded_months.items() if len(rows) > 1
    }
    for fund, start, end, opening, closing, rate in result:
        assert [[start, opening], [end, closing]] == [
            funded_months[fund][0][:2],
            funded_months[fund][-1][:2],
        ]
        assert (rate is not None) == (
            net_future_value(fund, -0.5) * net_future_value(fund, 0.5) < 0
        )
        if rate is not None:
            assert (
                net_future_value(fund, rate - 1e-9)
                * net_future_value(fund, rate + 1e-9)
                <= 0
            )


def test_money_weighted_return_handles_boundary_rate_and_long_history(spark):
    net_worths = [
        ("edge", 0, 100),
        ("edge", 1, 150),
        ("long", 0, 100),
        ("long", 6000, 200),
    ]
    rows = [
        {
            "fund_cnpj": fund,
            "month_start": month(offset),
            "net_worth": Decimal(net_worth),
            "monthly_net_flow": Decimal(0),
        }
        for fund, offset, net_worth in net_worths
    ]
    returns_df = performance.money_weighted_returns(
        create_df(spark, "fact_public_fund_monthly", rows)
    )
    assert collect_sorted_rows(returns_df, "fund_cnpj", "monthly_rate") == [
        ("edge", None),
        ("long", pytest.approx(2 ** (1 / 6000) - 1, abs=1e-9)),
    ]


def test_lookalike_groups_match_brute_force_pairwise_correlation(spark, raw_dir):
    sql = """
        SELECT fund_cnpj, public_fund_class, month_start, monthly_return
        FROM fact_public_fund_monthly JOIN silver_cvm_registry USING (fund_cnpj)
    """
    monthly_pdf = pd.DataFrame(
        select(sql, raw_dir), columns=["fund", "kind", "month", "rate"]
    )
    neighbors = {fund: set() for fund in monthly_pdf["fund"]}
    for _, class_pdf in monthly_pdf.groupby("kind"):
        returns_pdf = class_pdf.pivot(index="month", columns="fund", values="rate")
        is_correlated = returns_pdf.corr(min_periods=12) >= 0.99
        neighbors |= {
            fund: set(is_correlated.index[is_correlated[fund]]) - {fund}
            for fund in is_correlated
        }
    group_ids = {fund: fund for fund in neighbors}
    for _ in neighbors:
        group_ids = {
            fund: min(group_ids[other] for other in {fund, *neighbors[fund]})
            for fund in neighbors
        }
    group_sizes = Counter(group_ids.values())
    assert collect_sorted_rows(queries.lookalike_fund_groups(spark, raw_dir)) == sorted(
        (fund, len(neighbors[fund]), group_ids[fund], group_sizes[group_ids[fund]])
        for fund in neighbors
    )


def test_identical_funds_are_counted_without_pairwise_comparison(spark, spread_out):
    base_returns = np.sin(np.arange(14)).tolist()
    returns = {f"copy {n:03d}": base_returns for n in range(300)}
    returns |= {
        "scaled": [2 * r + 1 for r in base_returns],
        "short": base_returns[:11],
        "short twin": base_returns[:11],
    }
    returns |= {"flat": [0.1] * 14, "flat twin": [0.1] * 14}
    rows = [
        {"fund_cnpj": fund, "month_start": month(n), "monthly_return": rate}
        for fund, rates in returns.items()
        for n, rate in enumerate(rates)
    ]
    tables = build_tables(
        spark, fact_public_fund_monthly=rows, fund_registry=make_registry_rows(*returns)
    )
    groups_df = peers.group_correlated_funds(
        tables["fact_public_fund_monthly"], tables["silver_cvm_registry"]
    )
    assert Counter(collect_sorted_rows(groups_df.drop("fund_cnpj"))) == {
        (300, "copy 000", 301): 301,
        **{(0, fund, 1): 1 for fund in ("flat", "flat twin", "short", "short twin")},
    }


@pytest.mark.parametrize("data", ["tiny_dir", "small_dir", "medium_dir", "messy_dir"])
def test_risk_clusters_converge_with_low_inertia(spark, request, data):
    raw_dir = request.getfixturevalue(data)
    sql = """
        SELECT fund_cnpj, avg_monthly_return, avg_daily_volatility FROM gold_risk_return
        WHERE avg_monthly_return IS NOT NULL AND avg_daily_volatility IS NOT NULL
    """
    features = np.array([row[1:] for row in sorted(select(sql, raw_dir))])
    result = collect_sorted_rows(queries.fund_risk_clusters(spark, raw_dir))
    points = np.array([row[1:3] for row in result])
    labels = np.array([row[3] for row in result])
    assert points == pytest.approx(
        (features - features.mean(axis=0)) / features.std(axis=0)
    )
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).all()
    assert squared_distances.min(axis=1).sum() <= 0.4 * (points**2).sum()


def test_each_distinct_point_gets_own_cluster_when_fewer_than_k(spark):
    rows = [
        {
            "fund_cnpj": str(n),
            "avg_monthly_return": float(n % 3),
            "avg_daily_volatility": 0.1,
        }
        for n in range(30)
    ]
    clusters_df = peers.cluster_funds_by_risk(
        create_df(spark, "gold_risk_return", rows)
    )
    assert Counter(collect_sorted_rows(clusters_df, "risk_score", "cluster")) == {
        (0.0, n): 10 for n in range(3)
    }


def test_no_empty_clusters_with_duplicates_and_outlier(spark):
    points = [0.01] * 500 + [0.0101, 0.0102, 0.011, 0.02, 900.0]
    rows = [
        {"fund_cnpj": str(n), "avg_monthly_return": x, "avg_daily_volatility": x / 2}
        for n, x in enumerate(points)
    ]
    clusters_df = peers.cluster_funds_by_risk(
        create_df(spark, "gold_risk_return", rows)
    )
    assignments = set(collect_sorted_rows(clusters_df, "return_score", "cluster"))
    assert len(assignments) == 6
    assert {cluster for _, cluster in assignments} == set(range(5))
