"""Bronze ingestion: incremental loads of report archives and full reloads of the other sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotista.operators.columns import union_by_name
from cotista.runtime import materialize, scratch_scope, writing_unsorted
from cotista.settings import Period
from cotista.sources import archives, filings, indicators, landing, market
from cotista.storage.merge import KeyedTable, append_and_compact, compact
from cotista.storage.store import Snapshot, TableStore

REPORTS = "bronze_fund_reports"
REGISTRY = "bronze_fund_registry"
RESPONSES = "indicator_responses"
QUOTES = "market_quotes"
LOADED_FILES = "loaded_files"
UNREADABLE_FILES = "unreadable_files"
MEMBER_PROBLEMS = "member_problems"
REGISTRY_FILE_PROBLEMS = "registry_file_problems"
UNREADABLE_RESPONSES = "unreadable_responses"
UNREADABLE_PRICE_FILES = "unreadable_price_files"

_REPORTS_BY_SOURCE_MONTH = KeyedTable(
    REPORTS,
    ["file_path", "member_name", "row_no"],
    "coalesce(year(source_month) * 100 + month(source_month), 0)",
)
_LAST_RUN = "last_ingest_run"


@scratch_scope()
def ingest_reports(bronze: TableStore, landing_dir: str) -> Snapshot:
    """Load the files in ``landing_dir`` that aren't loaded yet and return a bronze snapshot.

    Loaded files are never fetched again, while unreadable files are retried on every run. A file's
    rows and its ``loaded_files`` entry are committed atomically, so an interrupted run can't lose
    or duplicate them. A run with no new files is a no-op and doesn't increment the run number.
    """
    with bronze.transaction() as txn:
        listing_df = landing.list_files(bronze.spark, landing_dir).select("file_path")
        if LOADED_FILES in txn:
            listing_df = listing_df.join(txn[LOADED_FILES], "file_path", "left_anti")
        listing_df = materialize(listing_df)
        unpacked = archives.unpack(landing.fetch_files(listing_df, landing_dir))
        unreadable_df = unpacked.unreadable.withColumnRenamed("error", "detail")
        readable_df = listing_df.join(unreadable_df, "file_path", "left_anti")
        if LOADED_FILES in txn and _has_no_new_files(readable_df, unreadable_df, txn):
            return bronze.snapshot()

        run_number = txn.notes[_LAST_RUN] = get_last_ingest_run(txn) + 1
        with writing_unsorted(bronze.spark):
            appended_df = txn.append(
                REPORTS,
                filings.read_reports(unpacked),
                _REPORTS_BY_SOURCE_MONTH.partition,
            )
        counts_df = appended_df.groupBy("file_path").agg(
            F.count("*").alias("row_count")
        )
        loaded_df = readable_df.withColumn("loaded_in_run", F.lit(run_number)).join(
            counts_df, "file_path", "left"
        )
        append_and_compact(txn, LOADED_FILES, loaded_df.fillna(0))
        problems_df = filings.find_report_file_problems(unpacked).filter(
            "problem != 'unreadable'"
        )
        append_and_compact(txn, MEMBER_PROBLEMS, problems_df)
        txn.replace(UNREADABLE_FILES, unreadable_df)
        compact(txn, _REPORTS_BY_SOURCE_MONTH)
    return txn


@scratch_scope()
def ingest_registry(bronze: TableStore, landing_dir: str) -> Snapshot:
    """Overwrite the bronze registry with the full extract in ``landing_dir``."""
    unpacked = archives.unpack(landing.read_files(bronze.spark, landing_dir))
    problems_df = filings.find_registry_file_problems(unpacked)
    return bronze.publish(
        {REGISTRY: filings.read_registry(unpacked), REGISTRY_FILE_PROBLEMS: problems_df}
    )


def ingest_responses(bronze: TableStore, landing_dir: str) -> Snapshot:
    """Overwrite the stored indicator API responses with the files in ``landing_dir``."""
    with bronze.transaction() as txn:
        files_df = landing.read_files(bronze.spark, landing_dir)
        responses_df = txn.replace(
            RESPONSES, indicators.read_landed_responses(files_df)
        )
        txn.replace(UNREADABLE_RESPONSES, indicators.find_landed_problems(responses_df))
    return txn


@scratch_scope()
def ingest_quotes(bronze: TableStore, landing_dir: str) -> Snapshot:
    """Overwrite the market quotes with the price files in ``landing_dir``."""
    quotes_df, unreadable_df = market.read_landed_quotes(
        landing.read_files(bronze.spark, landing_dir)
    )
    return bronze.publish({QUOTES: quotes_df, UNREADABLE_PRICE_FILES: unreadable_df})


def get_last_ingest_run(bronze: Snapshot) -> int:
    """Return the number of the latest :func:`ingest_reports` run that changed the bronze layer."""
    return bronze.notes.get(_LAST_RUN, 0)


def read_reports_after_run(bronze: Snapshot, run_number: int) -> DataFrame:
    """Read the reports loaded after ``run_number``, scanning only their files' month partitions."""
    new_files_df = bronze[LOADED_FILES].filter(F.col("loaded_in_run") > run_number)
    months_df = new_files_df.select(
        filings.parse_file_month(F.col("file_path")).alias("source_month")
    )
    reports_df = bronze.read(REPORTS, _REPORTS_BY_SOURCE_MONTH.partitions_of(months_df))
    return reports_df.join(new_files_df, "file_path", "left_semi")


def read_reports_for_years(bronze: Snapshot, years: Period | None) -> DataFrame:
    """Read the reports from the given years' files, or all reports if ``years`` is ``None``."""
    months = bronze.partitions(REPORTS)
    if years:
        months = [
            month
            for month in months
            if years.start.year <= month // 100 <= years.end.year
        ]
    return bronze.read(REPORTS, months)


def ingestion_status(bronze: Snapshot) -> DataFrame:
    """Return each report file's ``status``, the run that loaded it and its ``row_count``."""
    files_df = union_by_name(
        [
            bronze[LOADED_FILES].withColumn("status", F.lit("loaded")),
            bronze[UNREADABLE_FILES].withColumn("status", F.lit("unreadable")),
        ]
    )
    return files_df.select("file_path", "status", "loaded_in_run", "row_count").fillna(
        0, "row_count"
    )


def _has_no_new_files(
    readable_df: DataFrame, unreadable_df: DataFrame, bronze: Snapshot
) -> bool:
    newly_unreadable_df = unreadable_df.join(
        bronze[UNREADABLE_FILES], "file_path", "left_anti"
    )
    return readable_df.union(newly_unreadable_df.select("file_path")).isEmpty()
