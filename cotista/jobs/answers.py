"""Recurring business questions in Spark SQL, for a session that accesses tables only by name.

The statements are written as an analyst would submit them. They omit row numbers for large
rankings, because a global window would process all rows in one task; the numbers are added
afterwards using a distributed sort.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotista.operators.columns import union_by_name
from cotista.operators.ranking import number_rows, number_rows_within
from cotista.runtime import run_concurrently
from cotista.schemas import MONEY
from cotista.settings import FIXED_INCOME, Settings
from cotista.storage.store import Snapshot, TableStore


@dataclass(frozen=True)
class Question:
    """A SQL template over ``{db}`` and the column that is summed for its control total.

    Rankings sort descending by the first ``ranked_by`` column and use the others as tiebreakers.
    """

    statement: str
    control: str
    ranked_by: tuple[str, ...] = ()
    within: str | None = None


QUESTIONS = {
    "net_worth_history": Question(
        "SELECT month_start, fund_cnpj, public_fund_name, net_worth"
        " FROM {db}.fact_public_fund_monthly",
        control="net_worth",
        ranked_by=("net_worth", "fund_cnpj"),
        within="month_start",
    ),
    "accumulated_return_ranking": Question(
        "SELECT fund_cnpj, public_fund_name, expm1(sum(log1p(monthly_return))) accumulated_return"
        " FROM {db}.fact_public_fund_monthly WHERE monthly_return > -1 GROUP BY ALL",
        control="accumulated_return",
        ranked_by=("accumulated_return", "fund_cnpj"),
    ),
    "flows_by_fund_type": Question(
        "SELECT month_start, fund_type, sum(application_amount)::{money} applications,"
        " sum(redemption_amount)::{money} redemptions, sum(net_flow_amount)::{money} net_flow"
        " FROM {db}.fact_transactions JOIN {db}.dim_date USING (date_key)"
        " JOIN {db}.dim_fund USING (fund_key) GROUP BY ALL",
        control="net_flow",
    ),
    "applications_by_profile": Question(
        "WITH holdings AS (SELECT customer_id, fund_key, sum(application_amount) paid_in"
        " FROM {db}.fact_transactions GROUP BY ALL)"
        " SELECT fund_type, investor_profile, sum(paid_in)::{money} applications FROM holdings"
        " JOIN {db}.dim_fund USING (fund_key) JOIN {db}.dim_customer USING (customer_id)"
        " GROUP BY ALL",
        control="applications",
        ranked_by=("applications", "investor_profile"),
        within="fund_type",
    ),
    "applications_by_city": Question(
        "WITH investors AS (SELECT customer_id, sum(application_amount) paid_in,"
        " sum(net_flow_amount) flow FROM {db}.fact_transactions GROUP BY ALL)"
        " SELECT city, state, sum(paid_in)::{money} applications, sum(flow)::{money} net_flow"
        " FROM investors JOIN {db}.dim_customer USING (customer_id) GROUP BY ALL",
        control="net_flow",
        ranked_by=("applications", "state", "city"),
    ),
    "selic_vs_fixed_income": Question(
        "WITH flows AS (SELECT month_start, sum(net_flow_amount)::{money} renda_fixa_net_flow"
        " FROM {db}.fact_transactions JOIN {db}.dim_fund USING (fund_key)"
        " JOIN {db}.dim_date USING (date_key) WHERE fund_type = :fixed_income GROUP BY ALL)"
        " SELECT month_start, selic_monthly_pct, renda_fixa_net_flow"
        " FROM flows JOIN {db}.fact_macro_monthly USING (month_start)",
        control="renda_fixa_net_flow",
    ),
    "ipca_vs_fund_returns": Question(
        "SELECT month_start, fund_cnpj, public_fund_name, ipca_monthly_pct, monthly_return"
        " FROM {db}.fact_public_fund_monthly JOIN {db}.fact_macro_monthly USING (month_start)",
        control="monthly_return",
    ),
    "market_vs_benchmark": Question(
        "SELECT month_start, ticker, monthly_return, volatility"
        " FROM {db}.fact_market_monthly WHERE ticker IN (:asset, :benchmark)",
        control="monthly_return",
    ),
    "mean_return_risk_ranking": Question(
        "WITH means AS (SELECT fund_cnpj, public_fund_name, avg(monthly_return) avg_monthly_return,"
        " avg(volatility) avg_daily_volatility FROM {db}.fact_public_fund_monthly GROUP BY ALL)"
        " SELECT *, try_divide(avg_monthly_return, avg_daily_volatility) return_risk_ratio"
        " FROM means",
        control="avg_monthly_return",
        ranked_by=("return_risk_ratio", "fund_cnpj"),
    ),
}


def write_answers(
    spark: SparkSession, database: str, output_store: TableStore, settings: Settings
) -> Snapshot:
    """Run every query against the catalog's ``database``, replacing the published results."""
    sql_params = {
        "fixed_income": FIXED_INCOME,
        "asset": settings.asset_ticker,
        "benchmark": settings.benchmark_ticker,
    }

    def run_query(question: Question) -> DataFrame:
        result = spark.sql(
            question.statement.format(db=f"`{database}`", money=MONEY), sql_params
        )
        if not question.ranked_by:
            return result
        measure, *tiebreakers = question.ranked_by
        order_by = [F.desc(measure), *map(F.asc_nulls_last, tiebreakers)]
        if question.within:
            return number_rows_within(result, question.within, order_by)
        return number_rows(result, order_by)

    return output_store.publish(
        dict(zip(QUESTIONS, run_concurrently(spark, run_query, QUESTIONS.values())))
    )


def answer_control_totals(answers: Snapshot) -> DataFrame:
    """Return the row count and control total of each published result."""
    return union_by_name(
        answers[name].agg(
            F.lit(name).alias("analysis"),
            F.count("*").alias("row_count"),
            F.sum(question.control).cast("double").alias("total"),
        )
        for name, question in QUESTIONS.items()
    )
