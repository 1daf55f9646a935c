from __future__ import annotations

from datetime import date

import pytest

from cotista.plans.tables import Tables
from cotista.quality import coverage, queries, reconciliation
from cotista.settings import Settings
from tests.support import (
    CUSTOMER,
    PRODUCT,
    make_transaction,
    report,
    collect_sorted_rows,
    build_tables,
    write_raw_tables,
)


def test_strict_coverage_check_fails_only_on_gaps_before_as_of_year(spark):
    reports = build_tables(spark, fund_daily_reports=[report(1, "s/d")])[
        "bronze_fund_reports"
    ]
    as_of = date(2024, 2, 10)
    current_coverage = coverage.monthly_coverage(reports, Settings(2024, 2026, as_of))
    assert coverage.report_gaps(current_coverage, strict=True) == {
        date(2024, 2, 1): "pending"
    }
    prior_coverage = coverage.monthly_coverage(reports, Settings(2023, 2023, as_of))
    assert len(coverage.report_gaps(prior_coverage)) == 12
    with pytest.raises(coverage.MissingMonthsError, match="2023-12"):
        coverage.report_gaps(prior_coverage, strict=True)


def test_invalid_ledger_rows_are_quarantined_with_failed_checks(spark, lake, tmp_path):
    ledger = [
        make_transaction(1),
        *[make_transaction(2)] * 3,
        make_transaction(3, amount="-1"),
        make_transaction(3, export_date=date(2024, 7, 1)),
        make_transaction(4, "2019-01-01", customer_id=2),
    ]
    raw_dir = write_raw_tables(
        spark,
        tmp_path / "raw",
        internal_transactions=ledger,
        internal_customers=[CUSTOMER],
        internal_funds=[PRODUCT],
        internal_accounts=[
            {"account_id": 1, "customer_id": 1, "account_open_date": "2020-01-01"}
        ],
    )
    checks = queries.ledger_integrity_check(spark, raw_dir, lake.path)
    counts = dict(collect_sorted_rows(checks, "check_name", "violations"))
    assert (
        counts.items()
        >= {"repeated_id": 3, "nonpositive_amount": 1, "unknown_fund": 0}.items()
    )
    quarantine = lake.quality.read("ledger_quarantine")
    assert collect_sorted_rows(
        quarantine, "transaction_id", "failed_checks", "copies"
    ) == [
        (2, ["repeated_id"], 2),
        (3, ["nonpositive_amount"], 1),
        (3, ["repeated_id"], 1),
        (
            4,
            ["unknown_customer", "wrong_owner", "before_opening", "outside_calendar"],
            1,
        ),
    ]


def test_rejected_reports_are_quarantined_with_raw_values(spark, lake, tmp_path):
    reports = [
        report(1, "2024-01-02"),
        report(2, "2024-02-30"),
        report(3, "s/d", fund=None),
    ]
    raw_dir = write_raw_tables(spark, tmp_path / "raw", fund_daily_reports=reports)
    assert (
        queries.fund_report_quality(spark, raw_dir, lake.path).first().rejected_rows
        == 2
    )
    assert collect_sorted_rows(
        lake.quality.read("report_quarantine"), "dt_comptc", "reason"
    ) == [
        ("2024-02-30", "invalid_date"),
        ("s/d", "no_fund_id"),
    ]


def test_mart_with_missing_rows_fails_reconciliation(spark, messy_dir):
    tables = Tables(spark, messy_dir)
    outcomes = reconciliation.compute_mart_outcomes(
        tables["fact_transactions"],
        tables["dim_date"],
        tables["dim_customer"],
        tables["dim_fund"],
    )
    marts = {name: tables[name] for name in reconciliation.LEDGER_MARTS}
    marts["gold_city_investment"] = marts["gold_city_investment"].filter(
        "state != 'SP'"
    )
    message = "^gold_city_investment is off by -"
    with pytest.raises(reconciliation.ReconciliationError, match=message):
        reconciliation.verify_marts(outcomes, marts)


def test_price_spike_must_deviate_from_both_adjacent_prices_after_restatements(
    spark, tmp_path
):
    prices = ["10", "1", "10", "0", "10", "100", "100", "1000", "100"]
    reports = [report(n, f"2024-01-0{n}", price) for n, price in enumerate(prices, 1)]
    reports += [report(20, "2024-01-08", "100"), report(21, "2024-01-09", "100,0")]
    raw_dir = write_raw_tables(spark, tmp_path, fund_daily_reports=reports)
    assert collect_sorted_rows(
        queries.fund_price_spikes(spark, raw_dir), "report_seq"
    ) == [(2,)]
    restatements = queries.fund_restatements(spark, raw_dir)
    assert collect_sorted_rows(
        restatements, "first_share_value", "latest_share_value"
    ) == [(1000, 100)]
