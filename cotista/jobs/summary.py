"""Control totals and overviews of published tables, used for run logs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotista.functions.aggregates import money_sum
from cotista.operators.columns import empty_table, union_by_name
from cotista.plans.publish import PublishedTables
from cotista.schemas import MONEY, table

# Net flow column names across tables. Each table has at most one of them.
NET_FLOW_COLUMNS = (
    "net_flow_amount",
    "daily_net_flow",
    "monthly_net_flow",
    "total_net_flow",
    "total_public_net_flow",
)

_MARKET_INDEXES = ("asset_index_base_100", "benchmark_index_base_100")
_CONTROL_TOTALS_SCHEMA = table(
    "table_name", table_name="string", row_count="bigint", net_flow_total=MONEY
)


def control_totals(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``row_count`` and ``net_flow_total`` (null if there is no net flow) per table."""

    def compute_totals(name: str, df: DataFrame) -> DataFrame:
        flow_col = next(
            (column for column in df.columns if column in NET_FLOW_COLUMNS), None
        )
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            (F.sum(flow_col) if flow_col else F.lit(None))
            .cast(MONEY)
            .alias("net_flow_total"),
        )

    if not tables:
        return empty_table(spark, _CONTROL_TOTALS_SCHEMA)
    return union_by_name(compute_totals(name, df) for name, df in tables.items())


def run_summary(published: PublishedTables) -> DataFrame:
    """Return the control totals of the tables a run published, labelled by ``layer``."""
    layers = {"silver": published.silver, "gold": published.gold}
    return union_by_name(
        control_totals(tables.spark, tables).select(F.lit(layer).alias("layer"), "*")
        for layer, tables in layers.items()
    )


def monthly_overview(gold: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize the four monthly marts and full outer join them into one row per month."""
    funds_by_month = gold["gold_public_funds_monthly"].groupBy("month_start")
    ledger_by_month = gold["gold_internal_flows_monthly"].groupBy("month_start")
    return _join_on_month(
        funds_by_month.agg(
            F.count("*").alias("fund_count"),
            money_sum("monthly_net_flow").alias("public_net_flow"),
            F.avg("return_index_base_100").alias("avg_fund_index"),
        ),
        ledger_by_month.agg(money_sum("net_flow_amount").alias("ledger_net_flow")),
        gold["gold_macro_funds_monthly"].select("month_start", "selic_monthly_pct"),
        gold["gold_market_comparison_monthly"].select("month_start", *_MARKET_INDEXES),
    ).fillna(0, "fund_count")


def public_overview(gold: Mapping[str, DataFrame]) -> DataFrame:
    """Return monthly metrics that together cover every public source."""
    return _join_on_month(
        gold["gold_macro_funds_monthly"].select(
            "month_start",
            "selic_monthly_pct",
            "ipca_monthly_pct",
            "renda_fixa_net_flow",
            "avg_public_fund_return",
            "total_public_net_flow",
        ),
        gold["gold_market_comparison_monthly"].select("month_start", *_MARKET_INDEXES),
    )


def fund_publish_status(funds_df: DataFrame, published: PublishedTables) -> DataFrame:
    """Return each requested fund's outcome: ``published``, ``unnamed`` or ``no_reports``."""
    report_counts_df = published["silver_cvm_fund_daily"].groupBy("fund_cnpj").count()
    outcome = (
        F.when(F.col("count").isNull(), "no_reports")
        .when(F.col("months_count").isNull(), "unnamed")
        .otherwise("published")
    )
    requested_df = (
        funds_df.select("fund_cnpj")
        .dropna()
        .distinct()
        .join(report_counts_df, "fund_cnpj", "left")
    )
    return requested_df.join(published["gold_risk_return"], "fund_cnpj", "left").select(
        "fund_cnpj",
        outcome.alias("outcome"),
        F.zeroifnull("count").alias("report_rows"),
        "months_count",
        "total_net_flow",
        "accumulated_return",
    )


def _join_on_month(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda left, right: left.join(right, "month_start", "full"), dfs)
