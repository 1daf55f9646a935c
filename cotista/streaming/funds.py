"""Streaming jobs for public fund filings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cotista.functions.aggregates import money_sum
from cotista.functions.dates import month_start
from cotista.operators.columns import empty_table
from cotista.operators.dedupe import keep_latest_row
from cotista.operators.flows import net_flow
from cotista.plans.silver import filter_valid_reports
from cotista.runtime import materialize, scratch_scope
from cotista.schemas import RAW
from cotista.sources import archives, filings, landing
from cotista.storage.folder import Folder
from cotista.storage.merge import KeyedTable, append_and_compact, merge
from cotista.storage.store import TableStore, Transaction
from cotista.streaming.runner import (
    Pace,
    create_file_stream_reader,
    read_raw_stream,
    start_stream,
)

FUND_STATES = KeyedTable("fund_states", ["fund_cnpj"], "pmod(xxhash64(fund_cnpj), 8)")
FUND_FLOWS = KeyedTable("fund_flows", ["fund_cnpj", "month_start"], "year(month_start)")
FILE_PROBLEMS_TABLE = "file_problems"
SKIPPED_FILES_TABLE = "overlooked_files"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Matches the paths that Spark's file source ignores.
_HIDDEN_PATH_PATTERN = r"(\A|/)[._]|\._COPYING_(/|\z)"


def start_fund_states(
    store: TableStore, landing_dir: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a stream that maintains each fund's latest price, net worth and daily return.

    The state holds each fund's two most recent days with a price. Older days can't affect the
    result, so it is independent of arrival order. Each micro-batch rewrites only the state
    partitions (see ``pace.state_partitions``) that contain one of its funds.
    """
    raw_df = read_raw_stream(store.spark, "fund_daily_reports", landing_dir, pace)
    priced_df = filter_valid_reports(filings.cast_reports(raw_df)).filter(
        F.col("share_value").isNotNull()
    )

    def merge_states(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        daily_df = existing_df.unionByName(incoming_df).select(
            "fund_cnpj", F.inline("recent_days")
        )
        return _compute_fund_states(daily_df)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        num_buckets = txn.notes.setdefault("fund_state_buckets", pace.state_partitions)
        table = replace(
            FUND_STATES, partition_sql=f"pmod(xxhash64(fund_cnpj), {num_buckets})"
        )
        merge(txn, table, _compute_fund_states(batch_df), merge_states)

    return start_stream(FUND_STATES.name, priced_df, store, process_batch, pace)


def read_fund_states(store: TableStore) -> DataFrame:
    """Return the current state of every fund."""
    return store.read(FUND_STATES.name).drop("recent_days")


def start_fund_flows(
    store: TableStore, landing_dir: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a stream that maintains each fund's monthly flow totals from landed report archives.

    Each path is processed once, so a file must be complete when it appears, and the replacement
    for an unreadable file must land under a new path. Spark skips empty files and those with a
    path component starting with ``.`` or ``_``, so these are listed separately at startup and, if
    ``pace.interval`` is set, on every micro-batch. Read failures are recorded in ``file_problems``.
    """
    root = Folder(store.spark, landing_dir).path.rstrip("/")
    raw_df = (
        create_file_stream_reader(store.spark, pace)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(root)
    )
    files_df = raw_df.select(
        F.substr("path", F.lit(len(root) + 2)).alias("file_path"), "content"
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        _ingest_files(
            txn, batch_df.filter(~F.col("file_path").rlike(_HIDDEN_PATH_PATTERN))
        )
        if pace.interval:
            _ingest_skipped_files(txn, root)

    with scratch_scope(), store.transaction() as txn:
        _ingest_skipped_files(txn, root)
    return start_stream(FUND_FLOWS.name, files_df, store, process_batch, pace)


def read_fund_flows(store: TableStore) -> DataFrame:
    """Return the current monthly totals, or an empty DataFrame if no file has been ingested."""
    snapshot = store.snapshot()
    if FUND_FLOWS.name in snapshot:
        return snapshot[FUND_FLOWS.name]
    return _compute_monthly_totals(
        archives.unpack(empty_table(store.spark, RAW["report_files"]))
    )


def _ingest_files(txn: Transaction, files_df: DataFrame) -> None:
    unpacked = archives.unpack(files_df)
    totals_df = _compute_monthly_totals(unpacked)
    merge(
        txn, FUND_FLOWS, totals_df, lambda old, new: _merge_totals(old.unionByName(new))
    )
    append_and_compact(
        txn, FILE_PROBLEMS_TABLE, filings.find_report_file_problems(unpacked)
    )


def _ingest_skipped_files(txn: Transaction, landing_dir: str) -> None:
    is_skipped = (F.col("size_bytes") == 0) | F.col("file_path").rlike(
        _HIDDEN_PATH_PATTERN
    )
    paths_df = (
        landing.list_files(txn.spark, landing_dir)
        .filter(is_skipped)
        .select("file_path")
    )
    if SKIPPED_FILES_TABLE in txn:
        paths_df = paths_df.join(txn[SKIPPED_FILES_TABLE], "file_path", "left_anti")
    paths_df = materialize(paths_df)
    if not paths_df.isEmpty():
        _ingest_files(txn, landing.fetch_files(paths_df, landing_dir))
        append_and_compact(txn, SKIPPED_FILES_TABLE, paths_df)


def _compute_fund_states(reports_df: DataFrame) -> DataFrame:
    daily_cols = ["date", "report_seq", "share_value", "net_worth"]
    recency_rank = F.row_number().over(
        Window.partitionBy("fund_cnpj").orderBy(F.desc("date"))
    )
    recent_df = (
        keep_latest_row(
            reports_df.select("fund_cnpj", *daily_cols),
            ["fund_cnpj", "date"],
            ["report_seq"],
        )
        .withColumn("recency", recency_rank)
        .filter(F.col("recency") <= 2)
        .groupBy("fund_cnpj")
        .agg(
            F.sort_array(F.collect_list(F.struct(*daily_cols)), asc=False).alias(
                "recent_days"
            )
        )
    )
    latest = F.get("recent_days", 0)
    previous = F.get("recent_days", 1)
    return recent_df.select(
        "fund_cnpj",
        *(latest[name].alias(name) for name in ("date", "share_value", "net_worth")),
        previous["date"].alias("previous_date"),
        (F.try_divide(latest["share_value"], previous["share_value"]) - 1).alias(
            "daily_return"
        ),
        "recent_days",
    )


def _compute_monthly_totals(files: archives.UnpackedFiles) -> DataFrame:
    flows_df = filter_valid_reports(filings.read_reports(files)).select(
        "fund_cnpj",
        month_start("date").alias("month_start"),
        F.lit(1).alias("report_rows"),
        F.col("date").alias("last_date"),
        F.col("daily_application").alias("monthly_application"),
        F.col("daily_redemption").alias("monthly_redemption"),
    )
    return _merge_totals(flows_df)


def _merge_totals(partial_totals_df: DataFrame) -> DataFrame:
    totals_df = partial_totals_df.groupBy(*FUND_FLOWS.key).agg(
        F.sum("report_rows").alias("report_rows"),
        F.max("last_date").alias("last_date"),
        money_sum("monthly_application").alias("monthly_application"),
        money_sum("monthly_redemption").alias("monthly_redemption"),
    )
    return totals_df.withColumn(
        "monthly_net_flow", net_flow("monthly_application", "monthly_redemption")
    )
