"""Named queries that run the source readers on a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cotista.plans.tables import Tables
from cotista.sources import archives, filings, indicators, landing
from cotista.sources.raw import read_raw
from cotista.storage.lake import Lake


def read_zipped_csv(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return each CSV member's size and digest. Unreadable archives go to the quality layer."""
    members_df, unreadable_df = archives.list_members(
        _files(spark, raw_dir, "report_files")
    )
    Lake(spark, lake_dir).quality.publish({"unreadable_archives": unreadable_df})
    return members_df


def report_header_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Report schema drift per member: the id column in use and any missing or extra columns."""
    return filings.check_report_headers(_files(spark, raw_dir, "report_files"))


def read_fund_reports(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Read all report files as typed rows. Skipped input is recorded in the quality layer."""
    files = archives.unpack(_files(spark, raw_dir, "report_files"))
    problems_df = filings.find_report_file_problems(files)
    Lake(spark, lake_dir).quality.publish({"report_file_problems": problems_df})
    return filings.read_reports(files)


def read_fund_registry(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read all registry files as typed rows, numbered within each file."""
    files = archives.unpack(_files(spark, raw_dir, "registry_files"))
    return filings.read_registry(files).drop("member_name")


def read_indicator_series(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return policy rate and inflation by date. Unreadable responses go to the quality layer."""
    tables = Tables(spark, raw_dir)
    unreadable_df = indicators.find_unreadable_responses(tables["indicator_responses"])
    Lake(spark, lake_dir).quality.publish({"unreadable_responses": unreadable_df})
    return tables["indicator_series"]


def read_market_prices(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return one row per downloaded closing price."""
    return Tables(spark, raw_dir)["market_prices"]


def _files(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    return landing.repartition_files(read_raw(spark, raw_dir, table))
