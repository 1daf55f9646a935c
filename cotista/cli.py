"""Command-line interface. Run ``python -m cotista <command> --help`` for details on each job."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotista.analytics import queries as analytics_queries
from cotista.incremental import queries as incremental_queries
from cotista.incremental.fund_days import merge_fund_days
from cotista.incremental.fund_mart import update_fund_mart
from cotista.incremental.transactions import merge_transactions
from cotista.jobs import queries as job_queries
from cotista.jobs.dashboard import MartReader, refresh_dashboard
from cotista.jobs.deliveries import load_deliveries
from cotista.jobs.ingest import ingest_reports, ingestion_status
from cotista.jobs.refresh import Sources, rebuild_marts, refresh
from cotista.jobs.summary import control_totals, run_summary
from cotista.plans import queries as plan_queries
from cotista.plans.tables import Tables
from cotista.quality import queries as quality_queries
from cotista.session import build_session
from cotista.settings import DEFAULT_END_YEAR, DEFAULT_START_YEAR, Period, Settings
from cotista.sources import queries as source_queries
from cotista.storage.lake import Lake
from cotista.storage.store import FILE_FORMATS
from cotista.storage.warehouse import open_warehouse, query_warehouse
from cotista.streaming import funds as fund_streams
from cotista.streaming import ledger as ledger_streams
from cotista.streaming.runner import Pace

Command = Callable[[SparkSession, Namespace], DataFrame]

_QUERY_MODULES = (
    source_queries,
    plan_queries,
    job_queries,
    quality_queries,
    incremental_queries,
    analytics_queries,
)
_STREAMS = {
    "monthly_flows": ledger_streams.start_monthly_flows,
    "redemption_pressure": ledger_streams.start_redemption_pressure,
    "unique_transactions": ledger_streams.start_unique_transactions,
    "fund_states": fund_streams.start_fund_states,
    "fund_flows": fund_streams.start_fund_flows,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print its result or write it to ``--output``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    options = {
        field.name: getattr(args, field.name, None) for field in fields(Settings)
    }
    overrides = {name: value for name, value in options.items() if value is not None}
    try:
        args.settings = Settings(**overrides)
        if getattr(args, "period", None):
            args.period = Period(*args.period)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cotista").setLevel(logging.INFO)

    result = args.command(build_session(args.master), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries that need only a session and the raw table directory, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild silver and gold from the raw sources, and load the warehouse."""
    funds = spark.read.text(args.funds).toDF("fund_cnpj") if args.funds else None
    published = refresh(
        Lake(spark, args.lake),
        Sources(args.raw, args.reports, args.registry, args.rates, args.prices, funds),
        args.settings,
        warehouse=args.warehouse,
        database=args.database,
        skip_public=args.skip_public,
        strict=args.strict,
        file_format=args.format,
    )
    return run_summary(published)


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Unpack newly landed report files into the bronze layer."""
    file_status = ingestion_status(
        ingest_reports(Lake(spark, args.lake).bronze, args.reports)
    )
    return (
        file_status.groupBy("status", "loaded_in_run")
        .count()
        .orderBy(F.desc("loaded_in_run"))
    )


def _deliveries(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load newly landed report files into the daily fund table and its monthly mart."""
    store = load_deliveries(Lake(spark, args.lake), args.reports, args.registry)
    return control_totals(spark, store.snapshot()).drop("net_flow_total")


def _marts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the marts from the stored dimensions and facts."""
    lake = Lake(spark, args.lake)
    marts = rebuild_marts(lake, args.settings).gold
    open_warehouse(spark, args.warehouse or lake.default_warehouse, args.database).load(
        marts
    )
    return control_totals(spark, marts)


def _dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the data set of every chart from the published marts."""
    lake = Lake(spark, args.lake)
    reader = MartReader(args.warehouse or lake.default_warehouse, lake.gold)
    run = refresh_dashboard(reader, lake.dashboard, args.settings.as_of, args.period)
    return control_totals(spark, run.datasets).drop("net_flow_total")


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a batch of raw rows into an incremental table."""
    batch = Tables(spark, args.raw)
    store = Lake(spark, args.lake).store(args.table)
    if args.table == "transactions":
        merge_transactions(store, batch["internal_transactions"])
    elif args.table == "fund_days":
        merge_fund_days(store, batch["bronze_fund_reports"])
    else:
        update_fund_mart(
            store, batch["bronze_fund_reports"], batch["silver_cvm_registry"]
        )
    return control_totals(spark, store.snapshot()).drop("net_flow_total")


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream files from a landing folder into a table, resuming where the last run stopped."""
    lake = Lake(spark, args.lake)
    store, options = lake.store(args.table), {}
    if args.table == "monthly_flows":
        options = {
            "funds": lake.gold.read("dim_fund"),
            "calendar": args.settings.calendar,
        }
    stream_config = Pace(args.files_per_batch, args.every)
    _STREAMS[args.table](
        store, args.landing, pace=stream_config, **options
    ).awaitTermination()
    return control_totals(spark, store.snapshot()).drop("net_flow_total")


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL over the tables of a warehouse."""
    return query_warehouse(spark, open_warehouse(spark, args.warehouse), args.statement)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query over the raw tables."""
    query = named_queries()[args.name]
    parameters = inspect.signature(query).parameters
    return query(
        spark, args.raw, **({"lake_dir": args.lake} if "lake_dir" in parameters else {})
    )


def _expirable(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the folders that no recent version of any table needs. Nothing is removed."""
    folders = Lake(spark, args.lake).expirable_folders(
        args.keep_versions, args.warehouse
    )
    return spark.createDataFrame([(folder,) for folder in folders], "folder string")


def _build_parser() -> ArgumentParser:
    common = ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    common.add_argument("--output", help="write the result to this new Parquet folder")
    common.add_argument(
        "--show", type=int, default=30, help="rows to print without --output"
    )

    years = ArgumentParser(add_help=False)
    years.add_argument("--start-year", type=int, help=f"default: {DEFAULT_START_YEAR}")
    years.add_argument("--end-year", type=int, help=f"default: {DEFAULT_END_YEAR}")
    years.add_argument(
        "--as-of", type=date.fromisoformat, help="day of the run; default: today"
    )

    tickers = ArgumentParser(add_help=False)
    tickers.add_argument("--asset-ticker", help=f"default: {Settings.asset_ticker}")
    tickers.add_argument(
        "--benchmark-ticker", help=f"default: {Settings.benchmark_ticker}"
    )

    raw = ArgumentParser(add_help=False)
    raw.add_argument("--raw", required=True, help="folder of the raw Parquet tables")
    lake = ArgumentParser(add_help=False)
    lake.add_argument("--lake", required=True, help="folder that holds all layers")
    warehouse = ArgumentParser(add_help=False)
    warehouse.add_argument(
        "--warehouse", help="folder or JDBC URL; default: <lake>/warehouse"
    )
    catalog = ArgumentParser(add_help=False)
    catalog.add_argument(
        "--database", help="show a folder warehouse in the catalog by this name"
    )

    parser = ArgumentParser(
        prog="cotista", description="Investment-fund analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = command.__doc__
        subparser = subparsers.add_parser(
            name, parents=[*parents, common], help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        return subparser

    job = add_command(
        "refresh", _refresh, raw, lake, warehouse, catalog, years, tickers
    )
    job.add_argument(
        "--skip-public", action="store_true", help="rebuild only the ledger's tables"
    )
    job.add_argument(
        "--fund-limit", type=int, help="keep only this many of the largest funds"
    )
    job.add_argument(
        "--strict", action="store_true", help="fail if a past month has no report"
    )
    job.add_argument(
        "--format", choices=FILE_FORMATS, default="parquet", help="of silver and gold"
    )
    job.add_argument(
        "--reports", help="landing folder to use in place of the raw reports"
    )
    job.add_argument(
        "--registry", help="landing folder to use in place of the raw register"
    )
    job.add_argument(
        "--rates", help="landing folder to use in place of the raw rate answers"
    )
    job.add_argument(
        "--prices", help="landing folder to use in place of the raw quotes"
    )
    job.add_argument("--funds", help="text file or folder with one id per fund to load")

    job = add_command("ingest", _ingest, lake)
    job.add_argument(
        "--reports", required=True, help="landing folder of the report files"
    )

    job = add_command("deliveries", _deliveries, lake)
    job.add_argument(
        "--reports", required=True, help="landing folder of the report files"
    )
    job.add_argument(
        "--registry", required=True, help="landing folder of the register files"
    )

    add_command("marts", _marts, lake, warehouse, catalog, tickers)

    job = add_command("dashboard", _dashboard, lake, warehouse)
    job.add_argument(
        "--period", nargs=2, type=date.fromisoformat, metavar=("FROM", "TO")
    )

    job = add_command("merge", _merge, raw, lake)
    job.add_argument("table", choices=("transactions", "fund_days", "fund_mart"))

    job = add_command("stream", _stream, lake, years)
    job.add_argument("table", choices=_STREAMS)
    job.add_argument(
        "--landing", required=True, help="folder in which the files arrive"
    )
    job.add_argument(
        "--every", help="keep running, and look for files this often: '5 minutes'"
    )
    job.add_argument("--files-per-batch", type=int, default=Pace.files_per_batch)

    job = add_command("sql", _sql)
    job.add_argument("--warehouse", required=True, help="folder or JDBC URL")
    job.add_argument("statement")

    job = add_command("query", _query, raw)
    job.add_argument(
        "name", choices=named_queries(), metavar="name", help="one of: %(choices)s"
    )
    job.add_argument(
        "--lake", help="where a query that publishes writes; default: scratch"
    )

    job = add_command("expirable", _expirable, lake)
    job.add_argument("--keep-versions", type=int, default=1, help="of each store")
    job.add_argument(
        "--warehouse", nargs="*", default=[], help="folders outside the lake to spare"
    )
    return parser
