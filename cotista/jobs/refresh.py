"""Main batch job: build the silver and gold layers from raw sources and load the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cotista.jobs import ingest
from cotista.plans.publish import PublishedTables, publish_tables
from cotista.plans.tables import MART_INPUTS, Tables
from cotista.quality.coverage import monthly_coverage, report_gaps
from cotista.runtime import releasing_shuffles
from cotista.schemas import GOLD, MODEL, SILVER
from cotista.settings import Settings
from cotista.sources.filings import with_report_seq
from cotista.storage.lake import Lake
from cotista.storage.warehouse import open_warehouse

log = logging.getLogger(__name__)

ALL_TABLES = (*SILVER, *GOLD)
LEDGER_TABLES = (
    "silver_internal_transactions",
    "silver_internal_customers",
    "silver_internal_accounts",
    "silver_internal_funds",
    "dim_date",
    "dim_customer",
    "dim_fund",
    "fact_transactions",
    "gold_internal_flows_monthly",
    "gold_investor_profile_fund_type",
    "gold_city_investment",
)
PUBLIC_FUND_TABLES = (
    "silver_cvm_fund_daily",
    "silver_cvm_registry",
    "fact_public_fund_monthly",
    "gold_public_funds_monthly",
    "gold_risk_return",
)


@dataclass(frozen=True)
class Sources:
    """The input sources for a run.

    Attributes:
        raw_dir: Directory of raw tables.
        reports_dir: Landing directory of report archives. Overrides the raw reports.
        registry_dir: Landing directory of registry files. Overrides the raw registry.
        rates_dir: Landing directory of indicator API responses, each stored as
            ``<series code>/<response id>.json``.
        prices_dir: Landing directory of quotes in JSON Lines format.
        funds: A ``fund_cnpj`` DataFrame of any size. Only these public funds are loaded.
    """

    raw_dir: str | None = None
    reports_dir: str | None = None
    registry_dir: str | None = None
    rates_dir: str | None = None
    prices_dir: str | None = None
    funds: DataFrame | None = None


def refresh(
    lake: Lake,
    sources: Sources,
    settings: Settings,
    *,
    warehouse: str | None = None,
    database: str | None = None,
    skip_public: bool = False,
    strict: bool = False,
    file_format: str = "parquet",
) -> PublishedTables:
    """Rebuild silver and gold, and load the gold tables into the warehouse.

    Args:
        lake: The lake to write the layers to.
        sources: The raw input sources.
        settings: Year range, as-of date and fund limit.
        warehouse: A directory or JDBC URL. Defaults to a directory in the lake.
        database: The Spark catalog database name for a directory-based warehouse.
        skip_public: Rebuild only the customer ledger tables, leaving the others unchanged.
        strict: Fail before overwriting silver or gold if a past year's report file is missing.
            Otherwise, missing months are logged and recorded in the quality layer.
        file_format: ``parquet`` or ``csv``, for silver and gold.
    """
    target = open_warehouse(lake.spark, warehouse or lake.default_warehouse, database)
    overrides = {}
    if not skip_public:
        overrides = _ingest_source_overrides(lake, sources, settings)
        reports_df = Tables(lake.spark, sources.raw_dir, settings, overrides)[
            ingest.REPORTS
        ]
        quality = lake.quality.publish(
            {"monthly_coverage": monthly_coverage(reports_df, settings)}
        )
        report_gaps(quality["monthly_coverage"], strict)
    table_names = LEDGER_TABLES if skip_public else ALL_TABLES
    with releasing_shuffles(lake.spark):
        published = publish_tables(
            lake, table_names, sources.raw_dir, settings, overrides, file_format
        )
    log.info("Loading %d gold tables into the warehouse", len(published.gold))
    target.load(published.gold)
    return published


def refresh_public_funds(
    lake: Lake, sources: Sources, settings: Settings
) -> PublishedTables:
    """Rebuild only the public funds' silver tables, monthly fact table and marts."""
    overrides = _ingest_source_overrides(lake, sources, settings)
    return publish_tables(
        lake, PUBLIC_FUND_TABLES, sources.raw_dir, settings, overrides
    )


def rebuild_marts(lake: Lake, settings: Settings) -> PublishedTables:
    """Rebuild the marts from the stored dimensional model, skipping any with missing inputs."""
    model = lake.gold.snapshot().only(MODEL)
    return publish_tables(lake, buildable_marts(model), settings=settings, given=model)


def buildable_marts(model_tables: Collection[str]) -> list[str]:
    """Return the marts whose inputs are all among the given dimension and fact tables."""
    return [
        mart for mart, inputs in MART_INPUTS.items() if set(inputs) <= set(model_tables)
    ]


def _ingest_source_overrides(
    lake: Lake, sources: Sources, settings: Settings
) -> Mapping[str, DataFrame]:
    """Ingest the landing directories and return the DataFrames that override raw tables."""
    overrides = {} if sources.funds is None else {"listed_funds": sources.funds}
    if sources.reports_dir:
        bronze = ingest.ingest_reports(lake.bronze, sources.reports_dir)
        reports_df = ingest.read_reports_for_years(bronze, settings.report_months)
        overrides[ingest.REPORTS] = with_report_seq(reports_df)
    for name, ingest_fn, landing_dir in (
        (ingest.REGISTRY, ingest.ingest_registry, sources.registry_dir),
        (ingest.RESPONSES, ingest.ingest_responses, sources.rates_dir),
        (ingest.QUOTES, ingest.ingest_quotes, sources.prices_dir),
    ):
        if landing_dir:
            overrides[name] = ingest_fn(lake.bronze, landing_dir)[name]
    return overrides
