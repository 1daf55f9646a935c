"""Data quality checks exposed as named queries over a directory of raw tables.

Queries that accept ``lake_dir`` write their output tables, such as quarantined rows, to that
directory, or to a scratch directory if it is omitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cotista.incremental.fund_days import current_fund_days
from cotista.plans.publish import publish_tables
from cotista.plans.tables import Tables
from cotista.quality import coverage, filings, ledger, reconciliation
from cotista.settings import Settings
from cotista.storage.lake import Lake


def monthly_coverage(
    spark: SparkSession,
    raw_dir: str,
    settings: Settings | None = None,
    strict: bool = False,
) -> DataFrame:
    """Report which monthly report files have landed. If ``strict``, raise if any is missing."""
    tables = Tables(spark, raw_dir, settings)
    months = coverage.monthly_coverage(tables["bronze_fund_reports"], tables.settings)
    if strict:
        coverage.report_gaps(months, strict=True)
    return months


def ledger_integrity_check(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid ledger rows and return the violation count for each check."""
    tables = Tables(spark, raw_dir)
    raw_ledger = tables["internal_transactions"]
    invalid_rows = ledger.find_invalid_rows(
        raw_ledger,
        tables["dim_customer"],
        tables["silver_internal_accounts"],
        tables["dim_fund"],
        tables.settings.calendar,
    )
    published = Lake(spark, lake_dir).quality.publish(
        {"ledger_quarantine": invalid_rows}
    )
    return ledger.count_violations(published["ledger_quarantine"], raw_ledger.count())


def fund_report_quality(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected rows and return quality metrics for each monthly report file."""
    tables = Tables(spark, raw_dir)
    rejected = filings.find_rejected_reports(tables["fund_daily_reports"])
    Lake(spark, lake_dir).quality.publish({"report_quarantine": rejected})
    return filings.summarize_file_quality(tables["bronze_fund_reports"])


def unnamed_fund_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the reporting funds excluded from gold because they have no valid name."""
    tables = Tables(spark, raw_dir)
    return filings.find_unnamed_funds(
        tables["bronze_fund_reports"], tables["silver_cvm_registry"]
    )


def mart_reconciliation(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the ledger marts and return included and excluded totals; raise on a mismatch."""
    lake = Lake(spark, lake_dir)
    gold = publish_tables(
        lake, ["fact_transactions", *reconciliation.LEDGER_MARTS], raw_dir
    ).gold
    tables = Tables(spark, raw_dir, given=gold)
    outcomes = reconciliation.compute_mart_outcomes(
        tables["fact_transactions"],
        tables["dim_date"],
        tables["dim_customer"],
        tables["dim_fund"],
    )
    outcomes = lake.quality.publish({"mart_outcomes": outcomes})["mart_outcomes"]
    reconciliation.verify_marts(outcomes, gold)
    return outcomes


def net_worth_breaks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return filings whose net worth is more than 1% off the value implied by price and flows."""
    reports = Tables(spark, raw_dir)["bronze_fund_reports"]
    measures = ["share_value", "net_worth", "daily_application", "daily_redemption"]
    return filings.find_net_worth_breaks(current_fund_days(reports, measures))


def fund_price_spikes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return current filings priced at least five times above or below both adjacent days."""
    reports = Tables(spark, raw_dir)["bronze_fund_reports"]
    return filings.find_price_spikes(current_fund_days(reports, ["share_value"]))


def fund_restatements(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return each fund and date restated by a later filing, with its first and latest values."""
    return filings.find_restatements(Tables(spark, raw_dir)["bronze_fund_reports"])
