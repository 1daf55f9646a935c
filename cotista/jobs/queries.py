"""Batch jobs exposed as named queries. Each runs a job and reads back its published output.

Output is written to ``lake_dir``, or to a new scratch directory if none is given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotista.functions.aggregates import money_sum
from cotista.jobs.answers import answer_control_totals, write_answers
from cotista.jobs.dashboard import MartReader, refresh_dashboard
from cotista.jobs.refresh import Sources, buildable_marts, refresh, refresh_public_funds
from cotista.jobs.summary import (
    control_totals,
    fund_publish_status,
    monthly_overview,
    run_summary,
)
from cotista.operators.columns import empty_table, union_by_name
from cotista.plans.publish import publish_tables
from cotista.plans.tables import Tables
from cotista.runtime import run_concurrently
from cotista.schemas import MARTS, MODEL
from cotista.settings import (
    DEFAULT_FUND_LIMIT,
    OPERATING_STATUS,
    REPORTING_DATE,
    Period,
    Settings,
)
from cotista.storage.lake import Lake
from cotista.storage.warehouse import open_warehouse

_SETTINGS = Settings(as_of=REPORTING_DATE)


def full_refresh(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    settings: Settings = _SETTINGS,
    warehouse: str | None = None,
    skip_public: bool = False,
) -> DataFrame:
    """Publish all silver and gold tables, load the warehouse, and return their control totals."""
    lake = Lake(spark, lake_dir)
    return run_summary(
        refresh(
            lake,
            Sources(raw_dir),
            settings,
            warehouse=warehouse,
            skip_public=skip_public,
        )
    )


def ledger_only_refresh(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refresh only the customer ledger tables, leaving the public tables unchanged."""
    return full_refresh(spark, raw_dir, lake_dir, skip_public=True)


def year_range_refresh(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    start_year: int = 2022,
    end_year: int = 2023,
) -> DataFrame:
    """Refresh a range of years from their report files and return a monthly mart overview."""
    settings = Settings(start_year, end_year, as_of=REPORTING_DATE)
    return monthly_overview(
        refresh(Lake(spark, lake_dir), Sources(raw_dir), settings).gold
    )


def fund_list_refresh(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    funds: DataFrame | None = None,
) -> DataFrame:
    """Publish tables for ``funds`` (default: operating funds) and return each fund's status."""
    if funds is None:
        funds = Tables(spark, raw_dir)["bronze_fund_registry"].filter(
            F.col("status") == OPERATING_STATUS
        )
    published = refresh_public_funds(
        Lake(spark, lake_dir), Sources(raw_dir, funds=funds), _SETTINGS
    )
    return fund_publish_status(funds, published)


def warehouse_sql_answers(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load the model into the catalog, query it from a new session, and return control totals."""
    lake = Lake(spark, lake_dir)
    database = database or f"warehouse_{uuid.uuid4().hex}"
    model = publish_tables(lake, MODEL, raw_dir).gold
    open_warehouse(spark, lake.default_warehouse, database).load(model)
    analyst_session = spark.newSession()
    output = Lake(analyst_session, lake.path).store("answers")
    write_answers(analyst_session, database, output, _SETTINGS)
    return answer_control_totals(lake.store("answers").snapshot())


def top_funds_refresh(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    fund_limit: int | None = DEFAULT_FUND_LIMIT,
) -> DataFrame:
    """Publish tables for only the largest public funds and return their risk-return mart."""
    settings = Settings(as_of=REPORTING_DATE, fund_limit=fund_limit)
    published = refresh_public_funds(Lake(spark, lake_dir), Sources(raw_dir), settings)
    return published["gold_risk_return"]


def build_available_marts(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Report which marts can be built, and their row counts, with each model table missing."""
    model = dict(publish_tables(Lake(spark, lake_dir), MODEL, raw_dir).gold)

    def summarize_marts_without(missing_table: str) -> DataFrame:
        available = {
            name: table for name, table in model.items() if name != missing_table
        }
        tables = Tables(spark, given=available)
        buildable = buildable_marts(available)
        marts = {
            mart: tables[mart] if mart in buildable else empty_table(spark, schema)
            for mart, schema in MARTS.items()
        }
        is_built = F.col("table_name").isin(buildable)
        return control_totals(spark, marts).select(
            F.lit(missing_table).alias("missing_table"),
            F.col("table_name").alias("mart"),
            is_built.alias("built"),
            F.when(is_built, F.col("row_count")).alias("row_count"),
        )

    # Union into a single plan so Spark computes a mart once for all cases with the same inputs.
    return union_by_name(run_concurrently(spark, summarize_marts_without, MODEL))


def write_layer_csv(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Export customers and transactions as CSV and return per-customer totals for auditing.

    The export is written to the lake's ``csv`` directory, alongside the Parquet layers.
    """
    lake = Lake(spark, lake_dir).csv_export
    table_names = ["dim_customer", "fact_transactions"]
    export = publish_tables(lake, table_names, raw_dir, file_format="csv")
    customer_totals_df = (
        export["fact_transactions"]
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("transaction_count"),
            money_sum("net_flow_amount").alias("net_flow_amount"),
        )
    )
    audit_df = export["dim_customer"].join(customer_totals_df, "customer_id", "left")
    return audit_df.fillna(0, ["transaction_count", "net_flow_amount"])


def dashboard_refresh(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Publish the marts, write each chart's dataset, and return the row count per dataset."""
    lake = Lake(spark, lake_dir)
    shared_facts = ["fact_transactions", "fact_public_fund_monthly"]
    gold = publish_tables(lake, [*shared_facts, *MARTS], raw_dir).gold
    open_warehouse(spark, lake.default_warehouse).load(gold)
    reader = MartReader(lake.default_warehouse, lake.gold)
    return (
        refresh_dashboard(reader, lake.dashboard, REPORTING_DATE, period)
        .report()
        .drop("status")
    )
