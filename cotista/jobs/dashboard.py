"""Dashboard job: read the published marts and write the dataset for each chart."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from itertools import compress

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotista.jobs.summary import control_totals
from cotista.operators.columns import (
    MissingColumnsError,
    conform_to_schema,
    empty_table,
    union_by_name,
)
from cotista.plans import dashboard
from cotista.runtime import run_concurrently
from cotista.schemas import MARTS, TableSchema
from cotista.settings import Period
from cotista.storage.store import Snapshot, TableStore
from cotista.storage.warehouse import open_warehouse

log = logging.getLogger(__name__)

_SPARK_ERRORS = (Py4JJavaError, PySparkException)


class MartReader:
    """Read the seven marts from the warehouse, falling back to gold files if it is down or empty.

    The ``source`` is chosen once for all marts, so data from different runs is never mixed.
    """

    def __init__(self, warehouse: str, gold: TableStore):
        self._spark = gold.spark
        try:
            tables = open_warehouse(gold.spark, warehouse).tables()
        except _SPARK_ERRORS as error:
            # Log only the exception type: the message may contain the URL, including a password.
            log.warning("The warehouse can't be reached (%s)", type(error).__name__)
            tables = {}
        self.source = "warehouse" if tables else "files"
        self._tables = tables or gold.snapshot()
        self.missing = [name for name in MARTS if name not in self._tables]
        self.unreadable: list[str] = []
        log.info("Reading marts from the %s", self.source)
        if self.missing:
            log.warning("Not found in the %s: %s", self.source, ", ".join(self.missing))

    def read(self, name: str) -> DataFrame:
        """Return a mart cast to its declared types, or an empty one if missing or unreadable."""
        if name not in MARTS:
            raise ValueError(f"{name!r} isn't one of the dashboard's marts")
        if name in self.missing or name in self.unreadable:
            return empty_table(self._spark, MARTS[name])
        mart_df = self._tables[name]
        existing_columns = set(mart_df.columns)
        column_types = {
            column: dtype
            for column, dtype in MARTS[name].columns.items()
            if column in existing_columns
        }
        return conform_to_schema(mart_df, TableSchema(column_types))

    def find_unreadable(self) -> list[str]:
        """Fully scan each mart and return those that newly fail. Later reads of them are empty."""

        def is_unreadable(name: str) -> bool:
            try:
                self.read(name).write.format("noop").mode("append").save()
            except _SPARK_ERRORS as error:
                log.warning("%s can't be read (%s)", name, type(error).__name__)
                return True
            return False

        newly_unreadable = list(
            compress(MARTS, run_concurrently(self._spark, is_unreadable, MARTS))
        )
        self.unreadable += newly_unreadable
        return newly_unreadable

    def describe(self) -> DataFrame:
        """Return each mart's source, whether it was found there, row count and latest month."""

        def describe_mart(name: str) -> DataFrame:
            mart_df = self.read(name)
            month = (
                F.col("month_start")
                if "month_start" in mart_df.columns
                else F.lit(None)
            )
            return mart_df.agg(
                F.lit(name).alias("mart"),
                F.lit(self.source).alias("source"),
                F.lit(name not in self.missing).alias("found"),
                F.count("*").alias("row_count"),
                F.max(month.cast("date")).alias("last_month"),
            )

        return union_by_name(map(describe_mart, MARTS))


@dataclass(frozen=True)
class Chart:
    """A chart's tab, dataset transformation and input marts, and whether it filters by period."""

    tab: str
    compute: Callable[..., DataFrame]
    marts: tuple[str, ...]
    takes_period: bool


_FUNDS = "gold_public_funds_monthly"
_RISK = "gold_risk_return"
_FLOWS = "gold_internal_flows_monthly"
_PROFILES = "gold_investor_profile_fund_type"
_MACRO = "gold_macro_funds_monthly"
_MARKET = "gold_market_comparison_monthly"

CHARTS = {
    "overview_kpis": Chart("overview", dashboard.overview_kpis, (_FUNDS, _FLOWS), True),
    "top_funds_history": Chart(
        "overview", dashboard.top_funds_history, (_FUNDS,), True
    ),
    "top_accumulated_returns": Chart(
        "overview", dashboard.top_accumulated_returns, (_RISK,), False
    ),
    "monthly_flow_volumes": Chart(
        "flows", dashboard.monthly_flow_volumes, (_FLOWS,), True
    ),
    "top_net_flow_months": Chart(
        "flows", dashboard.top_net_flow_months, (_FLOWS,), True
    ),
    "fund_table": Chart("flows", dashboard.fund_table, (_FUNDS,), True),
    "profile_ranking": Chart(
        "investors", dashboard.profile_ranking, (_PROFILES,), False
    ),
    "top_cities": Chart(
        "investors", dashboard.top_cities, ("gold_city_investment",), False
    ),
    "macro_panel_series": Chart("macro", dashboard.macro_panel_series, (_MACRO,), True),
    "market_index_series": Chart(
        "market", dashboard.market_index_series, (_MARKET,), True
    ),
    "risk_return_ranking": Chart(
        "market", dashboard.risk_return_ranking, (_RISK,), False
    ),
    "gold_risk_return": Chart("market", dashboard.risk_return_scatter, (_RISK,), False),
}


@dataclass(frozen=True)
class DashboardRun:
    """The result of a dashboard refresh: its period, the written datasets and any failures."""

    period: Period
    datasets: Snapshot
    skipped: Mapping[str, list[str]]
    """The missing input columns for each skipped dataset."""
    unreadable: frozenset[str]
    """The marts that could not be read."""

    def status(self, dataset: str) -> str:
        """Return ``complete``, ``partial`` (only some input marts were readable) or ``skipped``."""
        marts = set(CHARTS[dataset].marts)
        if dataset in self.skipped or marts <= self.unreadable:
            return "skipped"
        return "partial" if marts & self.unreadable else "complete"

    def report(self) -> DataFrame:
        """Return ``tab``, ``dataset``, ``status`` and ``row_count`` for each written dataset."""
        table_name = F.col("table_name")

        def lookup_by_dataset(values: Iterable[str]) -> Column:
            return F.map_from_arrays(F.lit(list(CHARTS)), F.lit(list(values)))[
                table_name
            ]

        return control_totals(self.datasets.spark, self.datasets).select(
            lookup_by_dataset(chart.tab for chart in CHARTS.values()).alias("tab"),
            table_name.alias("dataset"),
            lookup_by_dataset(map(self.status, CHARTS)).alias("status"),
            "row_count",
        )


def refresh_dashboard(
    reader: MartReader, output: TableStore, as_of: date, period: Period | None = None
) -> DashboardRun:
    """Overwrite the dataset for each chart. All months are included if ``period`` is omitted.

    An unreadable mart is treated as empty, and charts that don't depend on it are unaffected. A
    dataset whose mart is missing required columns is dropped. In both cases, no stale version
    remains alongside the refreshed data.
    """
    try:
        run = _write_charts(reader, output, as_of, period)
    except _SPARK_ERRORS:
        if not reader.find_unreadable():
            raise
        run = _write_charts(reader, output, as_of, period)
    for name in CHARTS:
        if run.status(name) != "complete":
            log.warning("The data set %s is %s", name, run.status(name))
    return run


def _write_charts(
    reader: MartReader, output: TableStore, as_of: date, period: Period | None
) -> DashboardRun:
    marts = {name: reader.read(name) for name in MARTS}
    if period is None:
        monthly_marts = [
            mart for mart in marts.values() if "month_start" in mart.columns
        ]
        bounds = (
            dashboard.period_bounds(monthly_marts, as_of).first()
            if monthly_marts
            else (as_of, as_of)
        )
        period = Period(*bounds)
    skipped = {}

    with output.transaction() as txn:

        def write_dataset(name: str) -> None:
            chart = CHARTS[name]
            options = {"period": period} if chart.takes_period else {}
            try:
                txn.replace(
                    name, chart.compute(*(marts[m] for m in chart.marts), **options)
                )
            except MissingColumnsError as error:
                log.warning("Skipping %s. %s", name, error)
                skipped[name] = error.columns
                txn.drop(name)

        run_concurrently(output.spark, write_dataset, CHARTS)
    return DashboardRun(period, txn.only(CHARTS), skipped, frozenset(reader.unreadable))
